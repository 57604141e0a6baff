"""Protected values found by pattern, compared with a plain search of the same texts."""

import random
import re

from pyspark.sql import functions as F

from tablewright.llm import personal_data


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn(value: str) -> bool:
    doubled = [int(d) * (i % 2 + 1) for i, d in enumerate(reversed(digits(value)))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}


def test_values_equal_a_plain_search(spark):
    # Random strings made up for this test, of characters that start, join and break values.
    draw = random.Random(7)
    alphabets = ["0123456789 -", "012.", "0123456789.+() -", "ab1.@-_ ", "0018 -.+@é😀\n"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(4000)]
    texts += [None, "", "é😀 a@b.c", "4539 1488 0343 6467" * 2, "x 4539 1488 0343 6467 y", "9" * 3_000, "1." * 3_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    found = table.select("doc_id", *[personal_data._values(text, kind).alias(kind) for kind in PLAIN]).collect()
    seen = dict.fromkeys(PLAIN, 0)
    for row in found:
        for kind, (pattern, valid) in PLAIN.items():
            want = [m.span() for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(m[0])]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, texts[row.doc_id][:80])
            seen[kind] += len(want)
    assert min(seen.values()) > 10, seen
