"""Test that operators that shuffle the corpus return the same rows despite repeated shuffle output loss."""

from lakeintake.llm import jobs
from lakeintake.llm.conversation_repair import audit_conversations
from lakeintake.sources.tables import read_table
from tests.comparing import assert_same_rows, data_dir, run_jobs_concurrently
from tests.losing import losing_shuffle_output

JOBS = (
    jobs.near_copies,
    jobs.near_vectors,
    jobs.repeated_bytes,
    jobs.repeated_words,
    jobs.document_shards,
)


def conversation_audits(spark, folder):
    return audit_conversations(read_table(spark, folder, "conversations"))


def test_jobs_recover_from_lost_shuffle_output(spark):
    jobs_by_name = {
        job.__name__: job for job in (*JOBS, jobs.top_collocations, conversation_audits)
    }
    input_dir = data_dir("sf0.01")
    baseline_runs = run_jobs_concurrently(spark, jobs_by_name, input_dir)
    with losing_shuffle_output(spark):
        recovered_runs = run_jobs_concurrently(spark, jobs_by_name, input_dir)
    for name in jobs_by_name:
        assert_same_rows(recovered_runs[name].result(), baseline_runs[name].result())
