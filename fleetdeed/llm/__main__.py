"""The command line: run one corpus job on a folder of tables, and store its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from fleetdeed.llm import jobs
from fleetdeed.session import build_session
from fleetdeed.sources.results import ResultFolder
from fleetdeed.sources.scratch import temporary_tables

# Maps each job to the directory name for any artifacts it writes alongside its result.
JOBS = {
    jobs.score_quality: None,
    jobs.score_pages: None,
    jobs.score_toxicity: None,
    jobs.score_likelihood: "language_model",
    jobs.group_near_duplicates: None,
    jobs.group_similar_texts: None,
    jobs.collapse_repetitions: None,
    jobs.publish_manifest: None,
    jobs.mix_documents: None,
    jobs.tokenize_documents: None,
    jobs.archive_pages: "archives",
    jobs.find_neighbours: None,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and write its result."""
    parser = ArgumentParser("python -m fleetdeed.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder for results"
        )
    args = parser.parse_args(argv)

    spark = build_session()
    results = ResultFolder(spark, args.output)
    artifact_dir = JOBS[args.job]
    job_kwargs = (
        {"folder": f"{results.path}/{results.fresh_name(artifact_dir)}"}
        if artifact_dir
        else {}
    )
    with temporary_tables(spark):
        name = results.write(
            args.job.__name__, args.job(spark, args.data, **job_kwargs)
        )
    print(f"{results.path}/{name}")


if __name__ == "__main__":
    main()
