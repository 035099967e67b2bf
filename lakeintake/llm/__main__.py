"""CLI entry point for the corpus jobs: ``python -m lakeintake.llm COMMAND --option value ...``."""

from lakeintake import cli
from lakeintake.llm import (
    collocations,
    conversation_repair,
    decontamination,
    embedding_dedup,
    jobs,
    minhash_dedup,
    preferences,
    quality_rules,
    suffix_dedup,
    window_dedup,
)

COMMANDS = {
    command.__name__: command
    for command in (
        jobs.document_languages,
        jobs.document_quality,
        jobs.rule_verdicts,
        jobs.top_collocations,
        jobs.near_copies,
        jobs.near_vectors,
        jobs.repeated_bytes,
        jobs.repeated_words,
        jobs.benchmark_leaks,
        jobs.document_tokens,
        jobs.document_shards,
        minhash_dedup.drop_near_copies,
        embedding_dedup.group_near_vectors,
        suffix_dedup.remove_earlier_matches,
        window_dedup.remove_repeated_windows,
        decontamination.find_benchmark_items,
        preferences.format_preferences,
        quality_rules.filter_by_rules,
        collocations.mine_collocations,
        conversation_repair.repair_conversations,
        conversation_repair.repaired_turns,
        conversation_repair.audit_conversations,
    )
}

if __name__ == "__main__":
    cli.main(commands=COMMANDS)
