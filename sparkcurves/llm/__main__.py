"""Run a corpus job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from sparkcurves.errors import CurveError
from sparkcurves.llm import jobs
from sparkcurves.session import create_session_builder
from sparkcurves.sources.publishing import publish

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.texts_without_boilerplate,
        jobs.texts_without_repeats,
        jobs.near_duplicate_groups,
        jobs.source_mixture,
        jobs.token_counts,
        jobs.round_trip_digests,
        jobs.packed_pieces,
        jobs.training_shards,
        jobs.nearest_embeddings,
        jobs.embedding_codes,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, publish its result and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m sparkcurves.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data", help="the folder that holds the tables")
    parser.add_argument(
        "--output", required=True, help="the folder for the result and any files"
    )
    parser.add_argument("--tokenizers", help="the folder of tokenizer files")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    cli_kwargs = {
        "output_dir": f"{args.output}/files",
        "tokenizer_dir": args.tokenizers,
    }
    job_kwargs = {
        name: cli_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in cli_kwargs
    }
    try:
        result = job(create_session_builder().getOrCreate(), args.data, **job_kwargs)
        publish(result, f"{args.output}/result").show()
    except CurveError as error:
        raise SystemExit(f"sparkcurves: {error}") from error


if __name__ == "__main__":
    main()
