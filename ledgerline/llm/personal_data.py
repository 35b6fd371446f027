"""Personal data in texts, found by rules and by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find always counts.  Looser patterns add candidates: numbers
that fail a check, addresses with ``(at)``, phone numbers without a country
code, and long tokens that may be credentials.

Nobody has marked candidates as right or wrong.  Labelers vote on each instead:
a format check, a gazetteer of known prefixes and endings, the words before it, the
characters around it and its length.  Expectation maximisation estimates, per
kind, how often each labeler is right.  The labelers' joint verdicts then train the
span classifier, which also sees the neighbouring word and characters and decides
which candidates count.

All of it is SQL expressions and aggregates; the maximisation runs on counts
per combination of votes, a few hundred rows however large the corpus is.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import Workspace, read_corpus

#: Kinds in the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]
_MAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
#: Patterns and the kinds that they find.  Possessive quantifiers and the look-behinds keep
#: matching linear in the text; they do not change what a plain pattern would match.
FINDERS = [
    ("email", _MAIL_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9]){11,}+"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ("email", _MAIL_START + r" ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]++)++"),
    ("phone", r"(?<![0-9+.(-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,5}(?![0-9])"),
    ("secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"),
]
#: The first finders are strict: their matches count if they pass the kind's check.
STRICT = 4
#: Words before a span that speak for its kind, in English, German, French and Spanish.
CUES = {
    "email": r"mail|contact|kontakt|contacto|correo|courriel|write|schreib",
    "ip": r"\bip\b|server|host|address|adresse|direcci",
    "card": r"card|karte|carte|tarjeta|visa|master|credit|kredit",
    "phone": r"phone|call|tel|fon\b|mobil|fax|anruf|appel|llam",
    "secret": r"token|key|secret|password|passw|credential|schl.ssel|clave|cl[eé]\b",
}
#: Known endings of mail hosts, first digits of card issuers and calling codes, and prefixes of access tokens.
GAZETTEER = {
    "email": r"[.) ](?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us|ch|at|it|nl)$",
    "ip": r"^(?!0|10\.|127\.|2[2-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6011|65)",
    "phone": r"^\+?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:ghp_|gho_|sk_|pk_|AKIA|xox|eyJ|AIza)",
}
LABELERS = ["format", "gazetteer", "context", "alone", "length"]
#: Counts that a labeler starts with: right four times in five.
PSEUDO_COUNTS = (8.0, 2.0)
ROUNDS = 50


def _matches(documents: DataFrame) -> DataFrame:
    """``doc_id, finder, start, end, match, before, after`` of every match; offsets count code points."""
    found, gaps = documents.where(F.length("text") > 0).select("doc_id", "text"), []
    for i, (_, pattern) in enumerate(FINDERS):
        found = found.withColumn(f"found{i}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = found.where(" or ".join(f"size(found{i}) > 0" for i in range(len(FINDERS))))
    for i, (_, pattern) in enumerate(FINDERS):
        gaps.append(F.when(F.size(f"found{i}") > 0, F.split("text", pattern, -1)).alias(f"gaps{i}"))
    found = found.select("doc_id", *[f"found{i}" for i in range(len(FINDERS))], *gaps)

    def listed(i: int) -> Column:
        gap = F.col(f"gaps{i}")
        return F.transform(f"found{i}", lambda match, at: F.struct(
            F.lit(i).alias("finder"), at.alias("at"), F.length(gap[at]).cast("long").alias("gap"), match.alias("match"),
            F.right(gap[at], F.lit(48)).alias("before"), F.left(gap[at + 1], F.lit(1)).alias("after")))
    rows = found.select("doc_id", F.explode(F.concat(*map(listed, range(len(FINDERS))))).alias("x")).select("doc_id", "x.*")
    so_far = Window.partitionBy("doc_id", "finder").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).drop("gap", "at")


def _by_kind(of: dict[str, Column]) -> Column:
    """The expression of a row's kind."""
    (first, value), *rest = of.items()
    chosen = F.when(F.col("kind") == first, value)
    for kind, value in rest:
        chosen = chosen.when(F.col("kind") == kind, value)
    return chosen


def _judged(matches: DataFrame) -> DataFrame:
    """Adds ``kind``, ``strict`` and one vote per labeler: 1 for, 0 against, null for no opinion."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count, size, match = F.length(digits), F.length("match"), F.col("match")
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    passes = _by_kind({
        "email": F.when(match.contains("@"), True), "ip": match.rlike(rf"^{small}(?:\.{small}){{3}}$"),
        "card": count.between(12, 19) & F.call_function("luhn_check", digits), "phone": count.between(9, 15),
        "secret": match.rlike("^(?:[0-9a-fA-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24,})$")})
    common = _by_kind({
        "email": size.between(8, 60), "ip": size.between(7, 15), "card": count.isin(13, 15, 16), "phone": count.between(10, 13),
        "secret": size.isin(20, 32, 36, 40, 64)})
    known = _by_kind({kind: F.when(F.when(F.lit(kind) == "card", digits).otherwise(match).rlike(pattern), True)
                      .otherwise(F.lit(None if kind == "secret" else False)) for kind, pattern in GAZETTEER.items()})
    cued = _by_kind({kind: F.when(F.lower("before").rlike(pattern), True) for kind, pattern in CUES.items()})
    alone = F.col("before").rlike(r"(?:^|[\s\"'(<:=])$") & ~F.col("after").rlike(r"[A-Za-z0-9_/@=]")
    kind = F.element_at(F.array(*[F.lit(kind) for kind, _ in FINDERS]), F.col("finder") + 1)
    votes = zip(LABELERS, (passes, known, cued, alone, common))
    judged = matches.withColumn("kind", kind)
    judged = judged.select("*", *[vote.cast("int").alias(name) for name, vote in votes])
    return judged.withColumn("strict", (F.col("finder") < STRICT) & (F.col("format") == 1))


def labeler_weights(patterns: list[tuple[tuple, int]]) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the labelers of one kind from ``(votes, candidates with them)``.

    Returns the log odds before any vote and, per labeler, what a vote
    against and a vote for adds.  A labeler counts as no worse than chance,
    which keeps the two classes from changing places.
    """
    def odds(votes: tuple) -> float:
        return prior + sum(weights[k][vote] for k, vote in enumerate(votes) if vote is not None)

    right, wrong = PSEUDO_COUNTS
    prior, weights = 0.0, [(log(wrong / right), log(right / wrong)) for _ in LABELERS]
    for _ in range(ROUNDS):
        chances = [1 / (1 + exp(-max(-30.0, min(30.0, odds(votes))))) for votes, _ in patterns]
        true = sum(n * p for p, (_, n) in zip(chances, patterns))
        false = sum(n * (1 - p) for p, (_, n) in zip(chances, patterns))
        prior = log((true + 1) / (false + 1))
        for k in range(len(LABELERS)):
            sums = [[right if vote == truth else wrong for vote in (0, 1)] for truth in (0, 1)]
            for p, (votes, n) in zip(chances, patterns):
                if votes[k] is not None:
                    sums[1][votes[k]] += n * p
                    sums[0][votes[k]] += n * (1 - p)
            hit, alarm = (sums[truth][1] / sum(sums[truth]) for truth in (1, 0))
            weights[k] = (log((1 - hit) / (1 - alarm)), log(hit / alarm)) if hit > alarm else (0.0, 0.0)
    return prior, weights


def _verdict(judged: DataFrame) -> Column:
    """The chance that a candidate is personal data, by its votes alone."""
    counts: dict[str, list] = {kind: [] for kind in KINDS}
    for row in judged.groupBy("kind", *LABELERS).count().collect():
        counts[row["kind"]].append((tuple(row[name] for name in LABELERS), row["count"]))
    odds = {}
    for kind, patterns in counts.items():
        prior, weights = labeler_weights(patterns)
        odds[kind] = F.lit(prior)
        for name, (against, favour) in zip(LABELERS, weights):
            odds[kind] += F.when(F.col(name) == 1, favour).when(F.col(name) == 0, against).otherwise(0.0)
    return 1 / (1 + F.exp(-_by_kind(odds)))


def _accepted(judged: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end`` of the candidates that the span classifier takes.

    A naive Bayes model: each trait of a candidate (votes, neighbouring
    characters, hashed word before it) adds the log ratio of its shares among
    likely true and likely false candidates.  Traits have a bounded number of
    values, so the table of weights stays small.
    """
    word = F.regexp_extract("before", r"([^\s\"'=:]+)[\s\"'=:]*$", 1)
    traits = F.array(*[F.concat_ws("=", F.lit(name), F.coalesce(F.col(name).cast("string"), F.lit("none"))) for name in LABELERS],
                     F.concat(F.lit("after="), F.when(F.col("after").rlike(r"^[\x20-\x7E]"), F.col("after")).otherwise("")),
                     F.concat(F.lit("word="), F.pmod(F.xxhash64(F.lower(word)), F.lit(1024)).cast("string")))
    known = judged.withColumn("chance", _verdict(judged)).withColumn("traits", traits)
    loose = known.where(~F.col("strict")).select("doc_id", "kind", "start", "end", F.explode("traits").alias("trait"))
    sums = known.select("kind", "chance", F.explode("traits").alias("trait")).groupBy("kind", "trait").agg(
        F.sum("chance").alias("true"), F.sum(1 - F.col("chance")).alias("false"))
    totals = known.groupBy("kind").agg(F.sum("chance").alias("all_true"), F.sum(1 - F.col("chance")).alias("all_false"))
    share = (F.col("true") + 1) / (F.col("all_true") + 2), (F.col("false") + 1) / (F.col("all_false") + 2)
    weights = sums.join(totals, "kind").select("kind", "trait", F.log(share[0] / share[1]).alias("weight"),
                                               F.log((F.col("all_true") + 1) / (F.col("all_false") + 1)).alias("prior"))
    return (loose.join(weights, ["kind", "trait"]).groupBy("doc_id", "kind", "start", "end")
            .agg((F.sum("weight") + F.first("prior")).alias("odds")).where("odds > 0").drop("odds"))


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id, rule_spans, spans``.

    Both are arrays of ``(start, kind_no, end)`` in order; ``kind_no`` counts
    :data:`KINDS` from 0, offsets are code points and ``end`` is exclusive.
    ``rule_spans`` holds what the strict patterns find, ``spans`` these and the
    accepted candidates that overlap none of them.

    ``documents`` has a unique ``doc_id`` and ``text``; other columns are
    ignored.  Null and empty texts have no spans, and no documents give no rows.
    """
    work = Workspace(documents.sparkSession, "personal_data")
    judged = work.store(_judged(work.store(_matches(documents))))
    kind_no = (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int").alias("kind_no")
    span = F.struct(F.col("start"), kind_no, F.col("end"))
    rules = work.store(judged.where("strict").groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("rule_spans")))
    covered = F.exists("rule_spans", lambda x: (x["start"] < F.col("end")) & (F.col("start") < x["end"]))
    candidates = work.store(judged.join(rules, "doc_id", "left").where(F.col("strict") | ~F.coalesce(covered, F.lit(False)))
                            .drop("rule_spans"))
    added = _accepted(candidates).groupBy("doc_id").agg(F.collect_set(span).alias("added"))
    nothing = F.array().cast("array<struct<start: bigint, kind_no: int, end: bigint>>")
    return (documents.select("doc_id").join(rules.join(added, "doc_id", "full"), "doc_id", "left")
            .withColumn("rule_spans", F.coalesce("rule_spans", nothing))
            .select("doc_id", "rule_spans", F.array_sort(F.concat("rule_spans", F.coalesce("added", nothing))).alias("spans")))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind_no"]], x["start"], x["end"])), ",")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``:
    the counts and the digest describe what the strict patterns find, ``spans`` lists
    all as ``kind:start:end``.
    """
    found = personal_data(read_corpus(spark, source_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda x: x["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(_joined("rule_spans"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
