"""The expenditure line parser against a plain-Python parser on random lines."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from shelfstat.plans.loaders import parse_expenditure_lines
from shelfstat.schema import RAW

CONTROL = "".join(chr(c) for c in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def whole(text):
    try:
        v = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 18 else None


def python_parse(line):
    """(id, salaries, benefits) for a good line, None for a bad one."""
    cells = re.split(r"[ \t\r\f\x0b]+", line.strip(CONTROL))
    if not INTEGER.fullmatch(cells[0]) or not -(2**63) <= int(cells[0]) < 2**63:
        return None
    if len(cells) == 1:
        return (int(cells[0]), Decimal(0), Decimal(0))
    if len(cells) == 2 or not (NUMBER.fullmatch(cells[1]) and NUMBER.fullmatch(cells[2])):
        return None
    s, b = whole(cells[1]), whole(cells[2])
    if s is None or b is None:
        return None
    return (int(cells[0]), s, b)


def random_line(rnd):
    # made-up lines for the test, many deliberately malformed
    pieces = [
        str(rnd.randint(-5, 10**6)), "+7", "007", "x", "", "1.5", "2.5e2", "-0.5", ".5", "5.",
        "1e", "3x", "99999999999999999999", "1e30", "12,5",
    ]
    seps = [" ", "\t", "  ", " \t ", "\r", "\x0b", "\x0c"]
    n = rnd.choice([0, 1, 1, 2, 3, 3, 3, 4])
    cells = [rnd.choice(pieces) for _ in range(n)]
    line = "".join(c + rnd.choice(seps) for c in cells)
    return rnd.choice(["", " ", "\t"]) + line.rstrip(rnd.choice(["", " "]))


def test_parser_matches_python(spark):
    rnd = random.Random(11)
    lines = [("f", 1, "header")] + [("f", i + 2, random_line(rnd)) for i in range(600)]
    df = spark.createDataFrame(lines, RAW["employee_expenditure_lines"])
    got = {
        r.line_no: ((r.employee_expenditure_id, r.salaries, r.benefits) if r.good else None)
        for r in parse_expenditure_lines(df).collect()
    }
    want = {no: python_parse(text) for _, no, text in lines[1:]}
    assert got == want
    good = sum(v is not None for v in want.values())
    assert 50 < good < len(want) - 50  # both kinds are well represented
