"""Command line: ``python -m shelfstat <command> ...``.

Commands:

  seed-all INPUT TARGET            load all tables from INPUT, replace them under TARGET
  seed-if-empty INPUT TARGET       load only the tables that are absent or empty
  reset TARGET                     make every stored table empty
  report INPUT TARGET N [P1 [P2]]  run menu report N on the stored tables (loading first if needed)
  report-batch INPUT TARGET OUT N ID1 ID2
                                   run every report, each written under OUT/<report>
  job NAME INPUT [OUT]             run any named job over raw inputs; write to OUT or print
  from-text TEXT_DIR INPUT         read the original text files into raw input tables

INPUT holds the raw inputs as Parquet (``states.parquet``, ...). Use
``spark-submit -m shelfstat ...`` or plain ``python -m`` for a local session.
"""

from __future__ import annotations

import sys

from shelfstat import jobs
from shelfstat.plans import load_jobs as J
from shelfstat.session import build_session
from shelfstat.sources.text import read_text_inputs, write_inputs


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    cmd, args = argv[0], argv[1:]
    spark = build_session()
    if cmd == "seed-all":
        J.seed_all(spark, args[0], args[1]).show(truncate=False)
    elif cmd == "seed-if-empty":
        J.seed_if_empty(spark, args[0], args[1]).show(truncate=False)
    elif cmd == "reset":
        J.reset_tables(spark, args[0]).show(truncate=False)
    elif cmd == "report":
        extra = args[3:5] + [None] * (2 - len(args[3:5]))
        J.run_report(spark, args[0], args[1], int(args[2]), *extra).show(50, truncate=False)
    elif cmd == "report-batch":
        J.report_batch(spark, args[0], args[1], args[2], float(args[3]), args[4], args[5]).show(truncate=False)
    elif cmd == "job":
        df = getattr(jobs, args[0])(spark, args[1])
        if len(args) > 2:
            df.write.mode("errorifexists").parquet(args[2])
        else:
            df.show(50, truncate=False)
    elif cmd == "from-text":
        write_inputs(read_text_inputs(spark, args[0]), args[1])
    else:
        print(f"unknown command {cmd!r}\n{__doc__}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
