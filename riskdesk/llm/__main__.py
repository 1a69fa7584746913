"""CLI entry point for the corpus jobs: ``python -m riskdesk.llm <job> ...``."""

from collections.abc import Sequence

from riskdesk import cli


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, ["riskdesk.llm.jobs"])


if __name__ == "__main__":
    main()
