"""Find secrets in texts through an inverted index of character trigrams.

Each rule's pattern is turned into a Boolean query: sets of trigrams of which
one must be in a text whole for the pattern to match. Postings of those
trigrams give the texts worth a regular expression. A pattern that forces no
trigram is run on every text. All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.storage import literal_table

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"
_GAP = "\0"
_MOST_SPELLINGS = 200


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of a match must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The common shapes of passwords in settings, access keys and digests.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: What follows the first line of a private key: everything up to its last line or,
#: if that is missing, its settings and lines of base64. Line breaks may be written as \n.
_KEY_BODY = (
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:[ \t\r\n]|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?![ \t]*+[^ \t\r\n\\\"'])))*+)"
)
#: Published token formats that hosting, chat and cloud services use.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + SERVICE_RULES


def _spellings(items) -> list[str]:
    """What a parsed pattern can match, with a gap for anything that isn't fixed."""
    found = [""]
    for code, value in items:
        if code is codes.LITERAL:
            more = [chr(value)]
        elif code is codes.IN and all(x is codes.LITERAL for x, _ in value):
            more = [chr(x) for _, x in value]
        elif code is codes.SUBPATTERN:
            more = _spellings(value[-1])
        elif code is codes.BRANCH:
            more = [x for part in value[1] for x in _spellings(part)]
        elif code is codes.MAX_REPEAT and value[:2] == (0, 1):
            more = ["", *_spellings(value[2])]
        elif code is codes.MAX_REPEAT and value[0] == 1:
            more = [x + _GAP for x in _spellings(value[2])]
        else:
            more = [_GAP]
        found = [x + y for x in found for y in (more if len(found) * len(more) <= _MOST_SPELLINGS else [_GAP])]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all of at least one set.

    Empty if some match needs no trigram: then every text has to be scanned.
    """
    sets = set()
    for spelling in _spellings(parser.parse(pattern)):
        low = spelling.lower()
        sets.add(frozenset(low[i : i + 3] for i in range(len(low) - 2) if _GAP not in low[i : i + 3]))
    return [] if frozenset() in sets else sorted((x for x in sets if not any(y < x for y in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``doc_id``) for each of ``trigrams`` in a text."""
    held = F.transform(F.array(F.lower("text")), lambda text: F.array_compact(F.array(*(F.when(F.contains(text, F.lit(x)), F.lit(x)) for x in trigrams))))
    return docs.select("doc_id", F.explode(held[0]).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each ``doc_id`` whose trigrams satisfy a rule's query, the ``kinds`` of those rules."""
    queries = [(r.kind, n, x, i, len(part)) for r in rules for n, part in enumerate(trigram_query(r.pattern)) for i, x in enumerate(sorted(part))]
    terms = literal_table(docs.sparkSession, queries, ["kind", "part", "trigram", "place", "size"])
    return (
        postings(docs, sorted({x[2] for x in queries}))
        .join(terms, "trigram")
        .groupBy("doc_id", "kind", "part", "size")
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("met"))
        .where("met = shiftleft(1L, size) - 1")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def pattern_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The leftmost matches of a rule that don't overlap, in code points."""
    pattern = F.lit(rule.pattern)
    rows = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), F.length).alias("checked"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, row: Column) -> Column:
        begin = done["at"] + row["before"]
        end = begin + F.coalesce(row["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(row["checked"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.rlike(text, pattern), F.aggregate(rows, start, step)["spans"]).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secret_spans`` to every row: where secrets are and of which kind, by position.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept, a column that is
    already named ``secret_spans`` is replaced. A null text counts as empty and
    has no spans. Rows that share a ``doc_id``, or have none, share their
    candidate rules, which adds scans but changes no result.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    kinds = candidates(docs, indexed).select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast(SPAN)
    found = [
        F.when(F.array_contains("_kinds", r.kind), pattern_spans(text, r, i)).otherwise(nothing) if r in indexed else pattern_spans(text, r, i)
        for i, r in enumerate(rules)
    ]
    joined = docs.drop("secret_spans").join(kinds, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    return joined.withColumn("secret_spans", F.array_sort(F.concat(*found))).drop("_candidate", "_kinds")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of each secret and keep every row and column.

    Of spans that overlap, the part that isn't yet masked goes as well.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        masked = F.when(span["end"] > done["at"], F.concat(done["text"], kept, F.when(span["start"] >= done["at"], F.lit(mask)).otherwise(F.lit(""))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(masked, done["text"]).alias("text"))

    clean = F.aggregate("secret_spans", start, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    found = find_secrets(docs, rules)
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(text)).select(*docs.columns)
