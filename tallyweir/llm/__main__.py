"""Command-line interface for jobs that run on a corpus directory."""

from tallyweir.__main__ import main
from tallyweir.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.document_languages,
        jobs.document_quality,
        jobs.near_copies,
        jobs.document_fingerprints,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.packed_pieces,
        jobs.packed_sequences,
        jobs.chat_windows,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
