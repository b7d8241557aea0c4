"""``python -m catalogsift.llm``: the command line of the corpus jobs."""

from catalogsift.cli import build_parser, main
from catalogsift.llm import jobs
from catalogsift.plans import jobs_in

if __name__ == "__main__":
    main(
        parser=build_parser(
            jobs_in(jobs), "Prepare text corpora for language-model training."
        )
    )
