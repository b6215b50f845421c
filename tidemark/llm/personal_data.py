"""Personal data in documents, found with column expressions alone.

Plain formats (addresses, card and phone numbers that pass their checks) always
count.  Wider generators propose further spans, which may overlap; boosted
trees judge them by format and context, and a threshold calibrated on held-out
examples selects those that count.
"""

from __future__ import annotations

import random
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import Split, calibrated_threshold, fit_trees, score_column, scores
from tidemark.llm.spans import digits, located, matches, passes_luhn
from tidemark.llm.text import whole_text

# Matches start at the start of a run, or right after the last match: the same matches, without a retry at each character.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# One pattern for each format, so that proposals can overlap where numbers stand side by side.
WIDE = {
    "number": r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "grouped": r"(?<![0-9A-Za-z])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
    "pair": r"(?<![0-9A-Za-z])[0-9]{4}\x20[0-9]{6}(?![0-9A-Za-z])",
    "triple": r"(?<![0-9A-Za-z])[0-9]{3}\x20[0-9]{3}\x20[0-9]{3}(?![0-9A-Za-z])",
    "social": r"(?<![0-9A-Za-z])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z])",
    "long_card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "mailbox": r"(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{0,63}+\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}+"
    r"(?:(?:\x20?(?:\(dot\)|\[dot\])\x20?|\x20dot\x20|\.)[A-Za-z]{2,24}+){1,4}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
}
#: Words before a span that speak for personal data, and for other numbers.
PERSONAL = r"(?i)\b(?:phone|call|tel|mobile|cell|fax|ssn|social security|passport|card|account|iban|licen[cs]e no|tax id|born|contact|mail|reach|write to)\b"
OTHER = r"(?i)\b(?:order|invoice|ticket|version|isbn|page|pages|total|part|serial|build|commit|sum|item|chapter|table|row|id)\b"
#: Labelled examples, a quarter of them held out; and the precision asked for.
EXAMPLES, PRECISION = 1200, 0.97


def _features(kind: Column, span: Column) -> list[Column]:
    value, number = span["value"], digits(span["value"])
    return [
        F.array_position(F.array(*map(F.lit, WIDE)), kind),
        F.length(value),
        F.length(number),
        F.size(F.split(value, r"[^0-9]+")),
        F.when(span["before"].rlike(PERSONAL), 1).otherwise(0),
        F.when(span["before"].rlike(OTHER), 1).otherwise(0),
        F.when(span["before"].rlike(r"[A-Za-z#$_=/.]$"), 1).otherwise(0),
        F.when(span["after"].rlike(r"^[A-Za-z%_/.-]"), 1).otherwise(0),
        F.when(value.rlike(r"^\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1).otherwise(0),
        F.when(value.rlike(r"[(\[]"), 1).otherwise(0),
    ]


def examples(n: int, seed: int = 11) -> list[tuple[str, str | None]]:
    """Made-up sentences with a number or address each, and which part of them is personal data, if any.

    In some, another number stands right beside it.
    """
    draw = random.Random(seed)

    def fill(form: str) -> str:
        letters = "abcdefghijklmnoprstuvw"
        return "".join(
            str(draw.randrange(10)) if c == "9" else draw.choice(letters) if c == "x" else draw.choice(letters).upper() if c == "X" else c
            for c in form
        )

    phones = ["(999) 999-9999", "999-999-9999", "999.999.9999", "9999 999999", "999 999 9999"]
    ids, cards = ["999-99-9999"], ["9999 9999 9999 9999", "9999999999999999", "9999-9999-9999-9999"]
    mails = ["xxxx.xxxxx (at) xxxxxx (dot) com", "xxxxx at xxxxxxx dot org", "xxxx[at]xxxxxx[dot]net", "xxx99 (at) xxxxxx.com"]
    accounts = ["XX99 9999 9999 9999 9999 99", "XX99XXXX99999999999999"]
    numbers = ["9999999999999999", "99999999", "9999999999", "2099-99-99", "99/99/2099", "9999999999999", "99 999 999", "9999.9999", "999-9-99-999999-9"]
    filler = ["ther onan", "le mentou", "der einkeit", "que ciones", "and the", "rethes", "in of"]
    yes = [
        (["call me at ", "phone: ", "tel. ", "my mobile is ", "fax ", "reach us on ", ""], phones),
        (["SSN ", "social security number ", "her SSN is ", ""], ids),
        (["card number ", "charged to card ", "credit card: "], cards),
        (["mail ", "write to ", "contact ", "", "reach me: "], mails),
        (["IBAN ", "account ", "transfer to account ", ""], accounts),
    ]
    no = [
        (["order ", "invoice no. ", "ticket #", "ISBN ", "part ", "serial ", "", "", "", "total ", "version ", "row ", "id="], numbers),
        ([""], ["9999999999999999", "9999999999999999 9999999999999999", "99999999999"]),
        (["it arrived on ", "since ", ""], ["2099-99-99", "99/99/2099", "99.99.2099"]),
        (["we looked ", "they met "], ["xxxx at xxxxx.Xxxx", "xxxxx at xxx.xxxxxxx"]),
        (["key ", "build ", "serial "], ["XX99 XXXX XXXX XXXX", "XX99XXXX9999XXXX"]),
    ]
    beside = ["999 ", "99999 ", "9999-99 "]
    found = []
    for i in range(n):
        cues, forms = draw.choice(yes if i % 2 else no)
        start, end, value = draw.choice(filler), draw.choice(filler), fill(draw.choice(forms))
        cue = draw.choice(cues)
        if cues is yes[0][0] and draw.random() < 0.4:
            cue = draw.choice(["order ", "ext. ", "row ", cue]) + fill(draw.choice(beside))
        found.append((f"{start} {cue}{value}{draw.choice([' ', '. ', ', '])}{end}", value if i % 2 else None))
    return found


def _wide_spans(rows: DataFrame) -> DataFrame:
    """Add ``_wide``: the proposed spans with ``kind`` and ``f``, their features."""
    rows = rows.withColumns({f"_found_{k}": matches(F.col("_text"), p) for k, p in WIDE.items()})
    rows = rows.withColumns({f"_at_{k}": located(F.col("_text"), p, F.col(f"_found_{k}")) for k, p in WIDE.items()})

    def described(kind: str) -> Column:
        return F.transform(
            f"_at_{kind}",
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                F.array(*[f.cast("double") for f in _features(F.lit(kind), s)]).alias("f"),
            ),
        )

    return rows.withColumn("_wide", F.concat(*map(described, WIDE))).drop(*[f"{p}_{k}" for k in WIDE for p in ("_found", "_at")])


def fit_judge(spark: SparkSession, n: int = EXAMPLES) -> tuple[list[Split | float], float]:
    """Trees over the candidates' features, and the log-odds from which a candidate counts."""
    rows = spark.createDataFrame([(i, *e) for i, e in enumerate(examples(n))], "i int, _text string, wanted string").coalesce(1)
    spans = _wide_spans(rows).select("i", "wanted", F.explode("_wide").alias("s"))
    found = spans.select("i", F.col("s.f").alias("f"), F.coalesce(F.col("s.value") == F.col("wanted"), F.lit(False)).alias("label")).collect()
    features, labels = np.array([r["f"] for r in found]), np.array([r["label"] for r in found])
    held = np.array([r["i"] for r in found]) % 8 < 2  # whole sentences of both kinds
    trees = fit_trees(spark, features[~held].tolist(), labels[~held].tolist())
    return trees, max(0.0, calibrated_threshold(scores(trees, features[held]), labels[held], PRECISION))


def _checked(kind: str, span: Column) -> Column:
    number = digits(span["value"])
    if kind == "ip":
        return ~F.exists(F.split(span["value"], r"\."), lambda part: part.cast("double") > 255)
    if kind == "card":
        return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: its id, an array (start, end, value) for each kind of BASE, and ``further``.

    Offsets count code points, ends excluded.  ``further`` has (kind, start,
    end, value) of the selected candidates; those that meet a base span or a
    better candidate are left out.  NULL and empty texts have empty arrays.
    Rows are judged one by one, in whole, without a shuffle.
    """
    trees, threshold = fit_judge(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("_id"), whole_text(text_column).alias("_text"))
    rows = rows.withColumns({f"_found_{k}": matches(F.col("_text"), p) for k, p in BASE.items()})
    rows = rows.withColumns(
        {k: F.filter(located(F.col("_text"), p, F.col(f"_found_{k}")), partial(_checked, k)) for k, p in BASE.items()}
    )
    rows = _wide_spans(rows.select("_id", "_text", *BASE))
    judged = F.transform(
        "_wide",
        lambda s: F.struct(
            score_column(trees, lambda i: F.get(s["f"], F.lit(i))).alias("score"), s["kind"].alias("kind"),
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        ),
    )

    def meet(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    rows = rows.withColumn("_likely", F.filter(judged, lambda s: s["score"] >= threshold))
    alone = F.filter(
        "_likely",
        lambda s: ~F.exists(F.concat(*BASE), lambda b: meet(s, b))
        & ~F.exists("_likely", lambda o: meet(s, o) & (F.struct(o["score"], o["start"], o["kind"]) > F.struct(s["score"], s["start"], s["kind"]))),
    )
    plain = [F.transform(k, lambda s: F.struct(s["start"], s["end"], s["value"])).alias(k) for k in BASE]
    further = F.transform(alone, lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"])).alias("further")
    return rows.select(F.col("_id").alias(id_column), *plain, further)
