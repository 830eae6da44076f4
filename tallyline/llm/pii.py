"""Finding and masking personal data in texts.

Four kinds are found by their form: e-mail addresses, IP addresses, payment
card numbers (with a valid check digit) and phone numbers.  A fifth kind,
``secret``, covers keys, tokens and passwords, which have no fixed form.  For
these, every word with a digit is a candidate, as is any word after a telling
one such as ``password:``, and several labelers vote on it: one by its form, one by lists of telling words, one by the text before it
and one by its length.  Expectation-maximisation estimates how reliable each
labeler is from how they agree over the whole corpus, and its verdicts train
a logistic classifier that decides each candidate.

All steps on documents are Spark SQL functions; only the counts of vote
patterns, whose number doesn't depend on the corpus, are fitted outside.
Positions count code points and ends are exclusive.  Null texts count as
empty; without candidates nothing is added; rows that repeat are searched each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import read_documents

# A lookbehind keeps each search from restarting inside a run that already failed,
# and possessive quantifiers keep it from backing up, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace({}, '[^0-9]', '')"
_VALID = {
    "email": "true",
    "ip": "forall(split(m, '[.]'), x -> coalesce(try_cast(x as int) <= 255, false))",
    "card": f"length({_DIGITS.format('m')}) between 14 and 19 and luhn_check({_DIGITS.format('m')})",
    "phone": f"length({_DIGITS.format('m')}) between 10 and 15",
}
_NEEDS = {"email": "contains(text, '@')", "ip": "text rlike '[0-9][.][0-9]'", "card": "text rlike '[0-9][ -]?[0-9]'", "phone": "text rlike '[+][0-9]'"}
# Words that tell of a secret, and words before harmless numbers.
SECRET_WORDS = ("password", "passwd", "pwd", "passphrase", "token", "secret", "apikey", "api_key", "api-key", "access_key", "bearer", "credential")
TOLD = f"(?i:{'|'.join(SECRET_WORDS)})" + r"[\"']?\s?[:=]\s?[\"']?"
# The short lookbehind spares most words the long one.
SECRET = rf"(?<![A-Za-z0-9_+/-])(?:[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+|(?<=[:=]\s?[\"']?)(?<={TOLD})[A-Za-z0-9_+/-]++)"
MAY_HOLD_SECRET = "[0-9:=]"
HARMLESS_WORDS = ("version", "license", "licence", "page", "chapter", "figure", "section", "article", "copyright", "volume", "table")
VOTERS = ("form_vote", "list_vote", "context_vote", "length_vote")
TRAITS = ("long", "very_long", "has_letters", "mostly_digits", "has_upper", "assigned", "quoted", "told")


def _bound(value: str, name: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running(values: str) -> str:
    """SQL for the running sums of an array, from 0."""
    return f"aggregate({values}, array(0), (s, x) -> concat(s, array(element_at(s, -1) + x)))"


def _sums_before(values: str) -> str:
    """SQL for the sum of all values before each one, in parts so that long arrays stay cheap."""
    parts = "transform(sequence(0, int((size(v) - 1) / n)), j -> slice(v, j * n + 1, n))"
    inner = f"flatten(transform(p, (part, j) -> transform(slice({_running('part')}, 1, size(part)), x -> b[j] + x)))"
    totals = _running("transform(p, part -> aggregate(part, 0, (s, x) -> s + x))")
    body = _bound("greatest(int(sqrt(size(v))), 1)", "n", _bound(parts, "p", _bound(totals, "b", inner)))
    return _bound(values, "v", f"if(size(v) = 0, array(), {body})")


def matches(text: str, pattern: str) -> str:
    """SQL for all matches of ``pattern``: start, end, the match ``m`` and the end of the text ``before`` it."""
    p = _quoted(pattern)
    found = "transform(sums, (s, i) -> struct(s + length(gaps[i]) as start, s + length(gaps[i]) + length(hits[i]) as stop, hits[i] as m, right(gaps[i], 24) as before))"
    sums = _sums_before("transform(hits, (m, i) -> length(m) + length(gaps[i]))")
    return _bound(f"regexp_extract_all({text}, {p}, 0)", "hits", _bound(f"split({text}, {p}, -1)", "gaps", _bound(sums, "sums", found)))


_SPAN = "struct<start:int,rank:int,stop:int,kind:string>"


def base_spans() -> Column:
    """Spans of the four kinds with a fixed form in the column ``text``, by start and kind."""
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = f"filter({matches('text', pattern)}, x -> {_bound('x.m', 'm', _VALID[kind])})"
        kinds.append(f"if({_NEEDS[kind]}, transform({valid}, x -> struct(x.start as start, {rank} as rank, x.stop as stop, '{kind}' as kind)), cast(array() as array<{_SPAN}>))")
    return F.expr(f"array_sort(concat({', '.join(kinds)}))")


def _votes(m: str, before: str) -> dict[str, str]:
    """SQL for each labeler's vote on a candidate: 1 secret, -1 harmless, 0 no opinion."""
    words = "|".join(SECRET_WORDS)
    return {
        "form_vote": f"case when {m} rlike '^[0-9]+$' then -1 when {m} rlike '^(AKIA|ASIA)[0-9A-Z]{{16}}$|^[0-9a-f]{{16,}}$|^(sk|pk|ghp|xox[a-z])[_-]' then 1 else 0 end",
        "list_vote": f"case when lower(concat({before}, {m})) rlike '{words}|akia' then 1 when lower({before}) rlike '({'|'.join(HARMLESS_WORDS)})[^a-z]*$' then -1 else 0 end",
        "context_vote": f"case when {before} rlike '[A-Za-z_]\\\\s*[:=]\\\\s*[\"\\']?$' then 1 when {before} rlike '[0-9][.,:/ ]?$' then -1 else 0 end",
        "length_vote": f"case when length({m}) >= 16 and {m} rlike '[A-Za-z]' then 1 when length({m}) < 10 then -1 else 0 end",
    }


def _traits(m: str, before: str) -> dict[str, str]:
    """SQL for the traits, true or false, that the final classifier sees."""
    return {
        "long": f"length({m}) >= 10", "very_long": f"length({m}) >= 16", "has_letters": f"{m} rlike '[A-Za-z]'",
        "mostly_digits": f"2 * length({_DIGITS.format(m)}) > length({m})", "has_upper": f"{m} rlike '[A-Z]'",
        "assigned": f"{before} rlike '[:=]\\\\s*[\"\\']?$'", "quoted": f"{before} rlike '[\"\\']$'",
        "told": f"{before} rlike {_quoted(TOLD + '$')}",
    }


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern marks a secret, by expectation-maximisation.

    ``votes`` has a row for each pattern and a column for each labeler;
    ``counts`` tells how often a pattern occurs.  Starts from the majority.
    """
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    for _ in range(rounds):
        log_odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)) * np.ones(len(votes))
        for column in votes.T:
            for vote in (-1, 0, 1):
                given = column == vote
                yes = (counts[given] @ truth[given] + 0.5) / (counts @ truth + 1.5)
                no = (counts[given] @ (1 - truth[given]) + 0.5) / (counts @ (1 - truth) + 1.5)
                log_odds[given] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def fit_classifier(traits: np.ndarray, truth: np.ndarray, counts: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic weights (the last is the constant) for soft labels, by Newton steps."""
    x = np.column_stack([traits, np.ones(len(traits))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (counts * (truth - p)) - ridge * w
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(curve, gradient)
    return w


def learn_secrets(docs: DataFrame) -> Sequence[float] | None:
    """Train the classifier of secrets on all candidates of the corpus; None if there are none."""
    candidate = F.explode(F.expr(matches("text", SECRET))).alias("c")
    found = docs.where(F.col("text").rlike(MAY_HOLD_SECRET)).select(candidate)
    columns = {**_votes("c.m", "c.before"), **_traits("c.m", "c.before")}
    # At most 3^4 vote patterns times 2^8 trait patterns, however large the corpus.
    patterns = found.select(*[F.expr(sql).cast("int").alias(name) for name, sql in columns.items()]).groupBy(*columns).count().collect()
    if not patterns:
        return None
    table = np.array([tuple(row) for row in sorted(patterns)], float)
    votes, traits, counts = table[:, :len(VOTERS)], table[:, len(VOTERS):-1], table[:, -1]
    return fit_classifier(traits, estimate_truth(votes, counts), counts).tolist()


def _secret_spans(weights: Sequence[float]) -> str:
    score = " + ".join(f"if({sql}, {w!r}D, 0D)" for w, sql in zip(weights, _traits("x.m", "x.before").values()))
    chosen = f"filter({matches('text', SECRET)}, x -> {score} + {weights[-1]!r}D > 0)"
    apart = f"filter({chosen}, x -> not exists(base, b -> b.start < x.stop and x.start < b.stop))"
    return f"if(text rlike '{MAY_HOLD_SECRET}', transform({apart}, x -> struct(x.start as start, {len(PATTERNS)} as rank, x.stop as stop, 'secret' as kind)), cast(array() as array<{_SPAN}>))"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with two arrays of spans added: ``base`` (fixed forms) and ``found`` (those and secrets)."""
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    weights = learn_secrets(texts)
    based = texts.withColumn("base", base_spans())
    return based.withColumn("found", F.expr(f"array_sort(concat(base, {_secret_spans(weights)}))") if weights else F.col("base"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind, as in ``<email>``; null texts stay null.

    Of spans that overlap, the part after the first one's end goes too.
    """
    step = (
        "struct(greatest(s.done, x.stop) as done, if(x.start < s.done, s.parts, "
        "concat(s.parts, array(substring(text, s.done + 1, x.start - s.done), concat('<', x.kind, '>')))) as parts)"
    )
    masked = f"aggregate(found, struct(0 as done, cast(array() as array<string>) as parts), (s, x) -> {step}, s -> concat(array_join(s.parts, ''), substring(text, s.done + 1)))"
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row")
    found = find_personal_data(docs.select(others, "text", F.col("text").isNull().alias("missing")))
    text = F.when(F.col("missing"), F.lit(None)).when(F.size("found") == 0, F.col("text")).otherwise(F.expr(masked))
    return found.select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')"


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data in every text of the ``documents`` table."""
    found = find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.expr(_listed("base")), 256).alias("base_sha256"), F.expr(_listed("found")).alias("spans"),
    )
