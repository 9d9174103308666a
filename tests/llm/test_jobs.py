import pytest

from marginbook.llm import jobs, jobs_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpus import collect_by_id

SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql(spark, larger_sample_dir, job):
    assert (
        assert_matches_sql(
            job(spark, larger_sample_dir), SQL_BY_JOB[job], larger_sample_dir
        )
        > 0
    )


def test_removed_spans_reproduce_deduplicated_text(spark, sample_dir):
    originals = collect_by_id(jobs.read_table(spark, sample_dir, "documents"))
    rows = collect_by_id(jobs.deduplicated_passages(spark, sample_dir))
    assert (
        rows.keys() == originals.keys()
        and 0 < sum(row.has_repeats for row in rows.values()) < len(rows) / 3
    )
    for doc_id, row in rows.items():
        text = originals[doc_id].text
        for span in filter(None, reversed(row.removed_spans.split(","))):
            start, end = map(int, span.split(":"))
            text = text[:start] + text[end:]
        assert text == row.text
