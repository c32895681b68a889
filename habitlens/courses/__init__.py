"""Online school analytics: demographics, teacher workload, pace, funnels and at-risk students.

The analyses build on the fact table from ``facts.build_lesson_facts``. Courses are keyed by exact
title, so two runs of a course with the same title are reported as one.
"""
