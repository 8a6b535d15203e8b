"""Run a corpus job from the command line: ``python -m lagbook.llm JOB CORPUS [options]``."""

from lagbook.cli import main
from lagbook.llm import jobs

_COMMANDS = (
    jobs.page_verdicts,
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.collapsed_texts,
    jobs.word_pair_classes,
    jobs.repeated_passages,
    jobs.deduplicated_texts,
    jobs.benchmark_contamination,
    jobs.private_texts,
    jobs.token_counts,
    jobs.packing_plan,
    jobs.shard_plan,
    jobs.embedding_codes,
)

main(jobs={job.__name__: job for job in _COMMANDS})
