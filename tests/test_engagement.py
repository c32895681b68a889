from datetime import datetime

import pytest

from habitlens.engagement import pages, queries, report, sql, views
from habitlens.sources import schemas
from habitlens.sources.parquet import read_table
from tests.awkward import POST_IDS_BY_BODY
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.exporting import list_written_tables

EXPECTED_SQL_BY_QUERY = {
    queries.post_report_job: sql.TOP_TAGS,
    queries.post_ingest: sql.FLAT_POSTS,
    queries.post_tags_by_views: sql.POST_TAGS_BY_VIEWS,
    queries.post_monthly_views: sql.POST_MONTHLY_VIEWS,
    queries.post_views_by_daypart: sql.POST_VIEWS_BY_DAYPART,
    queries.post_views_by_length: sql.POST_VIEWS_BY_LENGTH,
}


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


def parse_posts(spark, body):
    page_df = spark.createDataFrame(
        [(1, datetime(2021, 1, 1), body)], schemas.POST_PAGES
    )
    return pages.flatten_posts(pages.parse_pages(page_df))


def test_report_quarantines_malformed_pages(spark, awkward_dir, tmp_path):
    report.write_report(spark, awkward_dir, str(tmp_path))
    assert list_written_tables(tmp_path) == {
        *("posts", "unreadable_pages", "top_tags", "tags_by_views"),
        *("views_by_month", "views_by_daypart", "views_by_length"),
    }
    malformed_df = read_table(spark, str(tmp_path), "unreadable_pages")
    assert (
        collect_sorted_rows(malformed_df)
        == collect_sorted_rows(read_table(spark, awkward_dir, "post_pages"))[14:]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # A deliberately malformed page.
    item = '{"id": 2, "date": 1e30, "views": 3, "likes": {"count": 4}}'
    body = '{"response": {"items": [7, ' + item + "]}}"
    assert collect_sorted_rows(
        parse_posts(spark, body), "item_no", "post_id", "posted_at", "views", "likes"
    ) == [
        (1, None, None, None, None),
        (2, 2, None, None, 4),
    ]


@pytest.mark.parametrize(("body", "post_ids"), POST_IDS_BY_BODY.items())
def test_body_is_parsed_only_if_fully_valid_json(spark, body, post_ids):
    assert [row.post_id for row in parse_posts(spark, body).collect()] == post_ids


def test_months_and_dayparts_use_given_time_zone(spark):
    end_of_february_body = '{"response": {"items": [{"date": 1583020799}]}}'
    posts_df = parse_posts(spark, end_of_february_body)
    assert collect_sorted_rows(
        views.aggregate_by_month(posts_df, "Asia/Tokyo"), "month_label"
    ) == [("2020-Mar",)]
    dayparts_df = views.aggregate_by_daypart(posts_df, "Asia/Tokyo").filter(
        "post_count > 0"
    )
    assert collect_sorted_rows(dayparts_df) == [("morning", 1, 0.0, None)]


def test_report_reads_one_json_file_per_page(spark, tmp_path):
    (tmp_path / "first.json").write_text(
        '{"response":\n {"items": [{"text": "#A #a #b"}]}}\n'
    )
    (tmp_path / "second.json").write_text(
        '{"response": {"items": [{"text": "#b #a"}]}}'
    )
    (tmp_path / "notes.txt").write_text("#ignored")
    top_tags_df = report.write_report(spark, str(tmp_path), str(tmp_path / "report"))
    assert collect_sorted_rows(top_tags_df) == [
        ("all", 1, "#a", 3, 0.6),
        ("all", 2, "#b", 2, 0.4),
    ]
