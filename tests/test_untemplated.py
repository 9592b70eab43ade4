"""Tables found without rules: ruling lines against brute force, and mixed pages with known tables."""

from __future__ import annotations

import random

from notarium.operators import layout, untemplated
from notarium.sources.tables import read_table

WORDS = "doc_id string, page_no int, word_no int, x0 double, y0 double, x1 double, y1 double, text string"
LINES = "doc_id string, page_no int, x0 double, y0 double, x1 double, y1 double"


def word(page: int, no: int, x: float, y: float, text: str) -> tuple:
    return ("d", page, no, float(x), float(y), x + 3.6 * len(text), y + 6.0, text)


def merged(positions: set[float]) -> list[float]:
    kept, last = [], None
    for p in sorted(positions):
        if last is None or p - last > 1:
            kept.append(p)
        last = p
    return kept


def brute_force(words: list[tuple], lines: list[tuple]) -> set[tuple]:
    """The tables of one page by comparing all pairs of lines."""
    boxes = [(min(a, c), min(b, d), max(a, c), max(b, d)) for *_, a, b, c, d in set(lines) if a == c or b == d]
    group = list(range(len(boxes)))
    for _ in boxes:
        for i, a in enumerate(boxes):
            for j, b in enumerate(boxes):
                dx, dy = max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
                if dx * dx + dy * dy <= 1:
                    group[i] = group[j] = min(group[i], group[j])
    tables = []
    for g in set(group):
        own = [b for b, of in zip(boxes, group, strict=True) if of == g]
        xs, ys = merged({b[0] for b in own if b[0] == b[2]}), merged({b[1] for b in own if b[0] != b[2]})[::-1]
        if len(xs) > 1 and len(ys) > 1:
            tables.append(((min(b[0] for b in own), max(b[3] for b in own), max(b[2] for b in own), min(b[1] for b in own)), xs, ys))
    rows = set()
    for no, (area, xs, ys) in enumerate(sorted(tables, key=lambda t: (-t[0][1], t[0][0], -t[0][3], t[0][2]))):
        for r, (top, bottom) in enumerate(zip(ys, ys[1:])):
            cells = []
            for left, right in zip(xs, xs[1:]):
                inside = [w for w in set(words) if left <= (w[3] + w[5]) / 2 < right and bottom < (w[4] + w[6]) / 2 <= top]
                cells.append(" ".join(w[7] for w in sorted(inside, key=lambda w: (w[3], w[2]))))
            rows.add((words[0][1], no, *area, r, tuple(cells)))
    return rows


def test_ruled_tables_equal_brute_force_on_random_lines(spark):
    rng = random.Random(5)
    words, lines, expected = [], [], set()
    for page in range(1, 61):
        own = []
        for _ in range(rng.randint(2, 26)):
            x, y, length = rng.randint(0, 60) * 0.75, rng.randint(0, 60) * 0.75, rng.choice([5, 15, 30])
            own.append(("d", page, x, y, *rng.choice([(x + length, y), (x, y + length), (x - length, y), (x + length, y + 3)])))
        texts = [word(page, i, rng.randint(0, 60), rng.randint(0, 60), rng.choice("abcd")) for i in range(20)]
        expected |= brute_force(texts, own)
        words += texts + texts[:3]
        lines += own + own[:2]
    found = untemplated.ruled_tables(spark.createDataFrame(words, WORDS), spark.createDataFrame(lines, LINES)).collect()
    assert {(*r[1:8], tuple(r["cells"])) for r in found} == expected and len(found) == len(expected) > 20


def mixed_page(page: int, dx: float, dy: float) -> tuple[list[tuple], list[tuple]]:
    """A title, a table set by gaps, and a ruled table with a word between its columns' gaps."""
    placed = [(10, 300, "Title"), (10, 280, "item"), (60, 280, "price"), (10, 270, "tea"), (60, 270, "3"), (88.8, 270, "x"), (10, 200, "in"), (50, 200, "box"), (10, 180, "low")]
    words = [word(page, i, x + dx, y + dy, text) for i, (x, y, text) in enumerate(placed)]
    lines = [("d", page, x + dx, 170 + dy, x + dx, 210 + dy) for x in (5, 40, 80)] + [("d", page, 5 + dx, y + dy, 80 + dx, y + dy) for y in (170, 190, 210)]
    return words, [(*line[:2], *map(float, line[2:])) for line in lines]


def test_all_tables_of_mixed_pages_wherever_they_lie(spark):
    shifts = {1: (0, 0), 2: (0.1, 0.7), 3: (33.3, -12.34)}
    pages = [mixed_page(page, *shift) for page, shift in shifts.items()]
    words, lines = (sum((p[i] for p in pages), []) for i in (0, 1))
    plain = word(4, 0, 10, 10, "alone")
    rows = untemplated.all_tables(spark.createDataFrame([*words, plain], WORDS), spark.createDataFrame(lines, LINES)).collect()
    table = [(0, False, 0, ["item", "price", ""]), (0, False, 1, ["tea", "3", "x"]), (1, True, 0, ["in", "box"]), (1, True, 1, ["low", ""])]
    assert sorted(tuple(r)[1:] for r in rows) == sorted((page, *row) for page in shifts for row in table)


def test_detected_regions_of_a_page(spark):
    words, _ = mixed_page(1, 0, 0)
    rows = layout.cluster_rows(spark.createDataFrame(words[:6], WORDS).selectExpr("*", "'page' AS region", "0 AS area_no"))
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in layout.detect_regions(rows).collect()]
    assert found == [("d", 1, 0, 10.0, 286.0, 92.4, 270.0, 2)]


def test_all_tables_plan_does_not_repeat_its_steps(spark, sf0001):
    found = untemplated.all_tables(read_table(spark, sf0001, "note_words"), read_table(spark, sf0001, "note_rulings"))
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= 20
