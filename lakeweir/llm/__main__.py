"""Run a corpus operator on a data directory: ``python -m lakeweir.llm <plan> --data-dir ... --output ...``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from lakeweir.llm.plans import PLANS
from lakeweir.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result as Parquet."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    plan_help = "\n".join(
        f"{name}: {plan.__doc__}" for name, plan in plans_by_name.items()
    )
    parser = ArgumentParser(
        "python -m lakeweir.llm",
        epilog=plan_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=plans_by_name, metavar="plan", help="one of those listed below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    plans_by_name[args.plan](get_session(args.plan), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
