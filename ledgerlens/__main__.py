"""CLI entry point: ``python -m ledgerlens EXPORTS OUTPUT`` runs or resumes the full analysis."""

import argparse
import json
import logging
import sys
from pathlib import Path

from ledgerlens.errors import AnalysisError
from ledgerlens.plans.full_analysis import missing_outputs, run_analysis
from ledgerlens.session import build_session
from ledgerlens.settings import Settings, with_overrides
from ledgerlens.sources.outputs import OutputFolder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlens",
        description="Segment customers and rank anomalies from CSV exports.",
    )
    parser.add_argument(
        "exports", help="a CSV file of invoice lines, or a folder of them"
    )
    parser.add_argument(
        "output", help="the folder for the results; a stopped run resumes in it"
    )
    parser.add_argument(
        "--settings", type=Path, help="a JSON file of settings that differ"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--check", action="store_true", help="only list the missing outputs"
    )
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    try:
        overrides = json.loads(args.settings.read_text()) if args.settings else {}
        settings = with_overrides(Settings(), overrides)
        spark = build_session(args.master)
        if args.check:
            missing = missing_outputs(OutputFolder(spark, args.output))
            print("\n".join(missing) or "All outputs are there.")
            return 1 if missing else 0
        overview = run_analysis(spark, args.exports, args.output, settings)
        overview.orderBy("anomaly_rank").show(10)
    except (AnalysisError, FileNotFoundError, json.JSONDecodeError) as error:
        print(f"ledgerlens: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
