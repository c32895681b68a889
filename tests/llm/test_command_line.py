import pyarrow.parquet as pq

from habitlens.llm.__main__ import main


def test_output_table_is_named_after_job(spark, small_dir, tmp_path, capsys):
    main(["token-counts", small_dir, str(tmp_path)])
    output_table = pq.read_table(tmp_path / "token_counts.parquet")
    assert len(output_table) == len(pq.read_table(f"{small_dir}/documents.parquet"))
    assert "n_tokens" in capsys.readouterr().out
