"""Personal data in texts: known formats, and what several weak hints agree on.

Addresses, numbers and cards of a known format are spans by themselves. Names, other numbers
and mail addresses written out in words are only candidates: patterns, word lists and the words
around them (labelers) vote for or against each. Expectation-maximisation finds from their
agreement how reliable each labeler is, without any labelled text. The votes so weighed then
train a naive Bayes classifier on the form and surroundings of a span, and this decides.
All steps are DataFrame expressions; candidates are rows, so a text of any length is spread out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.session import cut_lineage, run_folder, write_table

# The patterns scan a text once: a run of characters is tried from its start (or from the end of
# the match before), and "++" never gives a character back.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Known formats by kind, in the order of the spans.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_UPPER, _LOWER = "[A-ZÀ-ÖØ-Þ]", "[a-zß-öø-ÿ]"
#: Candidates: two or three capitalised words, 7 or more digits in groups, and "name at host dot com".
CANDIDATES = {
    "name": rf"(?<![A-Za-zÀ-ÿ]){_UPPER}{_LOWER}++(?: {_UPPER}{_LOWER}++){{1,2}}(?![A-Za-zÀ-ÿ])",
    "number": r"(?<![0-9])(?=(?:[ ()./-]{0,2}[0-9]){7})[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+",
    "spelled_email": (r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?(?:[(\[]at[)\]]|(?<= )at(?= )) ?[a-z0-9-]++"
                      r"(?: ?(?:[(\[]dot[)\]]|(?<= )dot(?= )) ?[a-z0-9-]++)++"),
}
KINDS = (*FORMATS, *CANDIDATES)
#: Characters that any match of a kind has; texts without them are not searched.
HINTS = {"email": "@", "ip": ".", "phone": "+", "spelled_email": "dot"}
#: Most digits of a card, and least and most of a phone number.
CARD_DIGITS, PHONE_DIGITS = (12, 19), (9, 15)
#: Marks the ends of matches while a text is cut up.
MARK = "\0"
#: Characters kept from either side of a match.
AROUND = 60

#: Common given names.
GIVEN_NAMES = """Anna Maria Peter Paul John James Mary Robert Michael Linda David Sarah Thomas Laura Daniel Julia
Martin Sophie Lucas Emma Noah Olivia Hans Klaus Ursula Jean Pierre Marie Claire Carlos Juan Ana Lucia Pedro Carmen
Luis Elena Ivan Olga Ahmed Fatima Wei Yuki Raj Priya George Susan Karen Kevin Brian Nancy Mark Helen""".split()
#: Capitalised words that are no names of people.
OTHER_CAPITALS = """The This That In On At For And But From With Monday Tuesday Wednesday Thursday Friday Saturday Sunday
January February March April May June July August September October November December North South East West New Saint
Street Road Avenue University Company Der Die Das Und Ein Eine Le La Les Des El Los Las Una""".split()
#: Ends of mail hosts.
TOP_DOMAINS = "com org net edu gov info io de fr es uk eu ch at".split()
#: Words before personal data, and before numbers and titles of other things.
PERSONAL_CUES = r"(?i)\b(?:name|named|mr|mrs|ms|dr|dear|contact|call|phone|tel|mobile|fax|mail|write to|ssn|passport|patient|born|signed)\b"
OTHER_CUES = r"(?i)(?:\b(?:isbn|issn|order|invoice|version|page|chapter|figure|price|total|item|serial|model)\b|[$€£#])"
#: A cue counts within so many characters before a candidate.
CUE_REACH = 25

#: Share of personal data among candidates that no labeler has an opinion on.
UNNOTICED = 0.02
#: A labeler starts as right in this share of its votes, as if so many votes had shown it.
START_RELIABILITY, START_VOTES = 0.8, 20
EM_ROUNDS, EM_CHANGE = 50, 1e-4
#: Features of the classifier are hashed into so many places, which bounds the model.
FEATURES = 1 << 16
#: A feature seen less often than about so many times says little.
SMOOTHING = 5.0
THRESHOLD = 0.5


def _matches(kind: str, parts: Column) -> Column:
    """Matches of a text cut into parts: every second part is one, the rest is what lies between."""
    def match(part: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("turn"), part.alias("value"), F.length(parts[i - 1]).alias("gap"),
            F.right(parts[i - 1], F.lit(AROUND)).alias("before"), F.left(parts[i + 1], F.lit(AROUND)).alias("after")))
    return F.filter(F.transform(parts, match), lambda x: x.isNotNull())


def _cut(text: Column, kind: str, pattern: str) -> Column:
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)
    return F.when(text.contains(HINTS[kind]), parts).otherwise(F.array(text)) if kind in HINTS else parts


def _well_formed(kind: Column, value: Column) -> Column:
    """Whether a match of a known format is one; candidates are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    of = lambda name: kind == KINDS.index(name)
    return (F.when(of("ip"), value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"))
            .when(of("card"), F.length(digits).between(*CARD_DIGITS) & F.call_function("luhn_check", digits))
            .when(of("phone"), F.length(digits).between(*PHONE_DIGITS)).otherwise(F.lit(True)))


def found_spans(docs: DataFrame, id_column: str, text_column: str, folder: str) -> DataFrame:
    """Spans of known formats, and candidates that overlap none of them.

    A row of ``docs`` is told by ``row``, as ids may repeat; without any span it has one row
    here whose kind is null. Columns: row, doc_id, kind (place in KINDS), start, end, value,
    before and after.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    text = F.when(text.contains(MARK), F.translate(text, MARK, "\x01")).otherwise(text)
    cut = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].alias("doc_id"), text.alias("text"))
    patterns = FORMATS | CANDIDATES
    cut = cut.select("row", "doc_id", *(_cut(F.col("text"), kind, pattern).alias(kind) for kind, pattern in patterns.items()))
    found = F.concat(*(_matches(kind, F.col(kind)) for kind in patterns))
    # Stored once: the row numbers then hold for every later step.
    stored = write_table(cut.select("row", "doc_id", found.alias("found")), f"{folder}/matches")
    each = stored.repartition("row").select("row", "doc_id", F.explode_outer("found").alias("m")).select("row", "doc_id", "m.*")
    in_turn = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_turn))
    each = each.withColumn("start", F.col("end") - F.length("value"))
    # A match that fails its format is no span, but the text of its row still needs a row here.
    each = each.withColumn("kind", F.when(_well_formed(F.col("kind"), F.col("value")), F.col("kind")))
    known = F.col("kind") < len(FORMATS)
    before = F.max(F.when(known, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    behind = F.min(F.when(known, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    each = each.withColumn("overlaps", F.coalesce((before > F.col("start")) | (behind < F.col("end")), F.lit(False)))
    return write_table(each.withColumn("kind", F.when(known | ~F.col("overlaps"), F.col("kind")))
                       .select("row", "doc_id", "kind", "start", "end", "value", "before", "after"), f"{folder}/spans")


def votes() -> Column:
    """Votes of the labelers on a candidate: 1 personal data, -1 something else, 0 no opinion."""
    value, cue = F.col("value"), F.right("before", F.lit(CUE_REACH))
    def vote(kind: str | None, personal: Column, other: Column) -> Column:
        opinion = F.when(personal, 1).when(other, -1).otherwise(0)
        return opinion if kind is None else F.when(F.col("kind") == KINDS.index(kind), opinion).otherwise(0)
    words, never = F.split(value, " "), F.lit(False)
    return F.array(
        # Patterns: groups of a phone number or of a national id, against dates and plain amounts.
        vote("number", value.rlike(r"^(?:[0-9]{3}[ )./-]{1,2}[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"),
             value.rlike(r"^(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2})\b|^[0-9]{1,3}(?:\.[0-9]{3})+$")),
        # Word lists.
        vote("name", words[0].isin(GIVEN_NAMES), never),
        vote("name", never, F.arrays_overlap(words, F.array(*map(F.lit, OTHER_CAPITALS)))),
        vote("spelled_email", F.lower(F.regexp_extract(value, r"([A-Za-z0-9-]+)$", 1)).isin(TOP_DOMAINS), F.lit(True)),
        # Surroundings.
        vote(None, cue.rlike(PERSONAL_CUES), never),
        vote(None, never, cue.rlike(OTHER_CUES)),
        vote("name", F.col("after").rlike(r"^,? (?:said|says|wrote|lives|was born|jr)\b"), F.col("after").rlike(r"^ (?:of|the|and)\b")))


def _chance(share: float, reliability: list[float]) -> Column:
    """Probability that a candidate with these votes is personal data, if ``share`` of the judged ones are."""
    odds = sum((F.col("votes")[i] * F.lit(math.log(r / (1 - r))) for i, r in enumerate(reliability)), F.lit(math.log(share / (1 - share))))
    return F.when(F.exists("votes", lambda vote: vote != 0), 1 / (1 + F.exp(-odds))).otherwise(F.lit(UNNOTICED))


def labeler_reliability(voted: DataFrame) -> tuple[float, list[float]]:
    """Share of personal data among judged candidates, and how often each labeler is right.

    Both follow from how the votes (column ``votes``) agree, by expectation-maximisation over
    the distinct patterns of votes; their number is bounded by the labelers, not by the text.
    A labeler that never votes keeps its start value.
    """
    patterns = cut_lineage(voted.where(F.exists("votes", lambda vote: vote != 0)).groupBy("votes").agg(F.count("*").alias("n")).coalesce(1))
    count = 0 if patterns.isEmpty() else len(patterns.first()["votes"])
    share, reliability = 0.5, [START_RELIABILITY] * count
    for _ in range(EM_ROUNDS if count else 0):
        chance, vote, n = _chance(share, reliability), lambda i: F.col("votes")[i], F.col("n")
        right = lambda i: F.when(vote(i) == 1, chance).when(vote(i) == -1, 1 - chance).otherwise(0.0)
        sums = patterns.agg(F.sum(n), F.sum(n * chance), *(F.sum(n * F.abs(vote(i))) for i in range(count)),
                            *(F.sum(n * right(i)) for i in range(count))).first()
        mean = lambda total, every, start: min(max((total + start * START_VOTES) / (every + START_VOTES), 0.05), 0.98)
        share = mean(sums[1], sums[0], 0.5)
        new = [mean(sums[2 + count + i], sums[2 + i], START_RELIABILITY) for i in range(count)]
        change, reliability = max(abs(a - b) for a, b in zip(new, reliability)), new
        if change < EM_CHANGE:
            break
    return share, reliability


def features() -> Column:
    """Hashed features of a candidate: its form, its votes and the words on both sides."""
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), f"{_UPPER}+", "A"), f"{_LOWER}+", "a")
    words = lambda column: F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    named = lambda name, items: F.transform(items, lambda x, i: F.xxhash64(F.lit(name), "kind", i, x))
    near = lambda column, start: F.slice(words(column), start, F.lit(2))
    last = F.greatest(F.size(words(F.col("before"))) - 1, F.lit(1))
    every = F.concat(F.array(F.xxhash64(F.lit("form"), "kind", form)), named("vote", F.col("votes")),
                     named("before", near(F.col("before"), last)), named("after", near(F.col("after"), F.lit(1))))
    return F.transform(every, lambda x: F.pmod(x, F.lit(FEATURES)).cast("int"))


def classified(voted: DataFrame, share: float, reliability: list[float]) -> DataFrame:
    """Candidates with the ``score`` of a naive Bayes classifier trained on the weighed votes."""
    keys = ["row", "doc_id", "kind", "start", "end"]
    rows = voted.select(*keys, _chance(share, reliability).alias("chance"), F.explode(F.array_distinct(features())).alias("feature"))
    totals = voted.agg(F.sum(_chance(share, reliability)).alias("yes"), F.count("*").alias("all")).first()
    yes, no = totals["yes"], totals["all"] - totals["yes"]
    seen = rows.groupBy("feature").agg(F.sum("chance").alias("yes"), F.count("*").alias("all"))
    usual = SMOOTHING * F.col("all") / (yes + no)  # where a feature tells nothing
    weight = F.log((F.col("yes") + usual) / (yes + SMOOTHING)) - F.log((F.col("all") - F.col("yes") + usual) / (no + SMOOTHING))
    weights = F.broadcast(cut_lineage(seen.select("feature", weight.alias("weight"))))  # FEATURES rows at most
    return (rows.join(weights, "feature").groupBy(*keys)
            .agg((1 / (1 + F.exp(-F.sum("weight") - math.log(yes / no)))).alias("score")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every document, in code points, the end not included.

    Kinds: email, ip, card and phone are known formats; name, number and spelled_email are
    candidates that the classifier accepts, never in place of a known format. Null and empty
    texts have no spans; rows that repeat, or share an id, are each judged by themselves.

    Returns doc_id and spans (kind, start, end), ordered by start, then kind.
    """
    spans = found_spans(docs, id_column, text_column, run_folder(docs.sparkSession, "personal_data"))
    voted = cut_lineage(spans.where(F.col("kind") >= len(FORMATS)).withColumn("votes", votes()))
    accepted = spans.where(F.coalesce(F.col("kind") < len(FORMATS), F.lit(True))).select("row", "doc_id", "kind", "start", "end")
    if not voted.isEmpty():
        scored = classified(voted, *labeler_reliability(voted))
        kept = F.when(F.col("score") >= THRESHOLD, F.col("kind"))
        accepted = accepted.union(scored.select("row", "doc_id", kept, "start", "end"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    name = F.array(*map(F.lit, KINDS))
    return accepted.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select(
        "doc_id", F.transform("spans", lambda x: F.struct(name[x["kind"]].alias("kind"), x["start"].alias("start"),
                                                          x["end"].alias("end"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by known format, their digest and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["kind"].isin(*FORMATS))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in FORMATS),
                        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
