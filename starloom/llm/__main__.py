"""Entry point for ``python -m starloom.llm``, with one subcommand per corpus report."""

from starloom import cli
from starloom.llm import queries

if __name__ == "__main__":
    cli.main(
        parser=cli.build_jobs_parser(
            "python -m starloom.llm", cli.get_module_reports(queries)
        )
    )
