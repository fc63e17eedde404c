"""Finds secrets in texts; a random forest sorts out the false findings.

Candidates are all values that follow a credential's name, of any length and characters, and elsewhere every
run of at least 16 key characters with a digit or a known start.  Each place is judged on its own.  The forest
judges a candidate by its length, its changes between kinds of characters, the share that the corpus's common words
cover, whether it looks like a path or address, and the words next to it.  It learns from labelled findings.

Where reviewers have labelled none, the form decides as far as it leaves no doubt: keys in the formats of known
issuers and values assigned to a credential's name are secrets; plain numbers, addresses, dates and
placeholders are not.  The forest learns from these and judges the others.  It then sees none of the marks that the
form is judged by, so that it can't just repeat those rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import join_lookup, read_table, saved, unit_hash

_KEY = r"[A-Za-z0-9_+/=.@:-]"
CANDIDATE = rf"(?<!{_KEY})(?=[A-Za-z_+/=.@:-]*+[0-9]|A[KS]IA){_KEY}{{16,}}"
#: A name that the value is assigned to, and marks at the end that belong to the sentence.
_NAME, _END = r"^[A-Za-z_-]{1,40}[=:]+", r"[.:,-]+$"
_CREDENTIALS = (r"(?i:passw(?:or)?d|passphrase|passcode|pwd|secret(?:[_-]?key)?|token|api[_ -]?key|access[_ -]?key"
                r"|private[_ -]?key|credentials?|auth(?:orization)?)[0-9]{0,2}")
_CLOSED = r"""["'`*)\]]{0,3}"""
#: A credential's name and what stands between it and the value: a sign or white space, perhaps a verb or scheme.
LEAD = (rf"{_CREDENTIALS}{_CLOSED}(?:\s*+(?:[:=\uFF1A]{{1,3}}>?|->)(?:\*\*(?=\s))?\s*+|\s++(?![:=\uFF1A]|->))"
        r"(?i:(?:is|was|bearer|basic)\s++)?")
#: A quoted value ends at its quote; others at white space or before the next name=.  Repeated groups are
#: possessive throughout, as others would need stack for each repetition in a long value.
_QUOTED = "|".join(rf"{q}[^{q}\n]++(?:(?<=\\){q}[^{q}\n]*+)*+(?={q})|{q}[^{q}\n]++(?={q})" for q in "\"'`")
NAMED = (rf"{LEAD}(?:{_QUOTED}|(?!{_CREDENTIALS}\W)(?=\S)[^\s&,;]*+(?:[&,;](?![\w.-]++=)[^\s&,;]*+)*+)")
#: Formats of keys that only their issuers make.
ISSUED = (r"^(A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,}|xox[abprs]-[\w-]{10,}"
          r"|[rs]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)$")
CREDENTIAL = rf"{_CREDENTIALS}\W{{0,4}}$"
PLACEHOLDER = r"(?i)(example|sample|dummy|placeholder|changeme|x{6,}|0{8,}|1234567)"
#: Not secrets by their form: numbers, host names and addresses, mail addresses, web addresses, dates and times.
HARMLESS = (r"^([0-9.:/+-]+|[\w.+-]+@(?!.*\.\.)[\w-][\w.-]*\.[\w-]+|[a-z]+://.*|(?!.*[./-]{2})\w[\w./-]*(?<=\w)\.[a-z]{2,4}"
            r"|[0-9]{4}-[0-9]{2}-[0-9]{2}T?[0-9:.Z+-]*)$")
#: What stands for a value without being one: empty values, types, variables, calls, web addresses.
NO_VALUE = (r"^((?i:null|none|nil|true|false|undefined|str|string|int|bool|bytes|optional|required)|\$?\{.*\}|<[^<>]*>|[*.]+"
            r"|[A-Za-z_]\w*(?:\.\w++)*+(\(\)?|\[)|[A-Za-z_]\w*(?:\.\w++)++[(\[].*|[a-z]+://.*)$")
#: Text without digits or signs, as in "the token of".
PLAIN = r"^[\p{L}\p{M}\p{Pd}\p{Po}\s&&[^@#%&*!\\/]]+$"
REPLACEMENT = "[SECRET]"
SAMPLE = 50_000  # labelled findings that train the forest
TREES = 30
COMMON_WORDS = 2_000  # most frequent words of the corpus, which tell names and prose from keys
#: What the forest always sees, and what it sees of candidates that reviewers have labelled.
SHAPE = ["length", "changes", "digit_share", "word_share", "path_marks", "prose_around"]
FEATURES = [*SHAPE, "near_credential", "near_placeholder", "assigned", "no_value", "plain"]
#: Columns made here; columns of the input with these names give way.
MADE = {"_parts", "_blocks", "_found", "value", "position", "named", "before", "after", "label", "features", "rawPrediction",
        "probability", "prediction", "score", "is_secret", *FEATURES}
BLOCK = 1_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once, however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_total(numbers: Column) -> Column:
    """Each number plus all before it.  Sums pass on over doubling distances, so n numbers take n log n steps."""
    def add(sums: Column, step: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - distance), F.lit(0)))

    steps = F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), steps), numbers, add)


def _places(text: Column, pattern: str) -> Column:
    """The text cut behind each match of a pattern, in order.

    Each part has ``start``, its place in the text from 1, ``gap``, the text up to the match, and ``match``, which
    is null in the last part.
    """
    cut = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                     lambda gap, match: F.struct(
                         gap.alias("gap"), match.alias("match"),
                         (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("size")))
    return _once(cut, lambda parts: F.zip_with(parts, _running_total(parts["size"]), lambda x, end: F.struct(
        (end - x["size"] + 1).alias("start"), x["gap"].alias("gap"), x["match"].alias("match"))))


def _blocks(text: Column | str) -> Column:
    """The text in blocks of BLOCK characters, from which :func:`_span` reads without passing over all before."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _span(blocks: Column, start: Column, length: Column) -> Column:
    """The characters of a text in blocks from a place on, counted from 1."""
    first, last = ((place / BLOCK).cast("int") for place in (start - 1, start + length - 1))
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start - first * BLOCK, length)


def _behind_name(part: Column) -> Column:
    """The value in a match of NAMED and its place."""
    body = F.regexp_replace(part.match, f"^{LEAD}", "")
    quoted = body.rlike("^[\"'`].")
    value = F.when(quoted, F.substring(body, F.lit(2), F.length(body))).otherwise(
        F.regexp_replace(body, r"""[.,;:)\]}>"'`]+$""", ""))
    place = part.start + F.length(part.gap) + F.length(part.match) - F.length(body) + quoted.cast("int")
    return F.struct(place.alias("position"), value.alias("value"), F.lit(True).alias("named"))


def _key_run(part: Column, start: Column) -> Column:
    """The value in a match of CANDIDATE and its place, in a text that begins at ``start``."""
    body = F.regexp_replace(part.match, _END, "")
    value = F.regexp_replace(body, _NAME, "")
    place = start + part.start - 1 + F.length(part.gap) + F.length(body) - F.length(value)
    return F.struct(place.alias("position"), value.alias("value"), F.lit(False).alias("named"))


def _candidates(part: Column) -> Column:
    """The candidates in one part of a text: key runs in its gap, then the value behind the name."""
    runs = F.transform(F.filter(_places(part["gap"], CANDIDATE), lambda x: x["match"].isNotNull()),
                       lambda x: _key_run(x, part["start"]))
    return F.concat(runs, F.transform(F.filter(F.array(part), lambda x: x["match"].isNotNull()), _behind_name))


def _in_context(found: Column, blocks: Column) -> Column:
    """A candidate with up to 40 characters on either side."""
    place, size = found["position"], F.length(found["value"])
    start = F.greatest(F.lit(1), place - 40)
    return F.struct(place.alias("position"), found["value"].alias("value"), found["named"].alias("named"),
                    _span(blocks, start, place - start).alias("before"),
                    _span(blocks, place + size, F.lit(40)).alias("after"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row for each place of a candidate in each text, with the words around it.

    Keeps the columns of ``docs`` other than ``text`` and adds ``value``, ``position`` (from 1), ``named``, whether it
    follows a credential's name, and ``before`` and ``after``, up to 40 characters on either side.  Null texts
    have no candidates.  Columns of ``docs`` that are named like one made here (``MADE``) are left out.
    """
    others = [c for c in docs.columns if c != "text" and c not in MADE]
    cut = docs.where(F.col("text").rlike(f"{CANDIDATE}|{NAMED}")).select(
        *others, _places(F.col("text"), NAMED).alias("_parts"), _blocks("text").alias("_blocks"))
    found = F.filter(F.flatten(F.transform("_parts", _candidates)), lambda x: x["value"] != "")
    return cut.select(*others, F.explode(F.transform(found, lambda x: _in_context(x, F.col("_blocks")))).alias("_found")) \
        .select(*others, "_found.*")


def common_words(docs: DataFrame, size: int = COMMON_WORDS) -> list[str]:
    """The most frequent words of three or more letters in all texts, in lower case."""
    words = docs.select(F.explode(_words("text")).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))


def add_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest looks at; ``words`` are common words."""
    length = F.length("value")
    runs = F.regexp_count("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    dictionary = F.lit(words) if words else F.array().cast("array<string>")

    def covered(text: Column | str) -> Column:
        return F.length(F.array_join(F.filter(_words(text), lambda x: F.array_contains(dictionary, x)), ""))

    around = F.concat_ws(" ", "before", "after")
    return found.withColumns({
        "length": length, "changes": runs / length,
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / length,
        "word_share": covered("value") / length,
        "path_marks": F.regexp_count("value", F.lit("[/.@:]")),
        "prose_around": covered(around) / F.length(around),
        "near_credential": (F.col("named") | F.col("before").rlike(CREDENTIAL)).cast("int"),
        "near_placeholder": F.concat_ws(" ", "before", "value", "after").rlike(PLACEHOLDER).cast("int"),
        "assigned": F.col("before").rlike(r"""[=:>\uFF1A]\W*$""").cast("int"),
        "no_value": F.col("value").rlike(NO_VALUE).cast("int"), "plain": F.col("value").rlike(PLAIN).cast("int")})


def form_label() -> Column:
    """1 for a candidate that is a secret by its form, 0 for one that isn't, null where the form leaves doubt."""
    value = F.col("value")
    named, assigned = F.col("near_credential") == 1, F.col("assigned") == 1
    mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9]")
    return (F.when(value.rlike(ISSUED), 1.0).when(value.rlike(PLACEHOLDER) | (F.col("no_value") == 1), 0.0)
            .when(named & assigned, 1.0).when(value.rlike(HARMLESS), 0.0).when(named & mixed, 1.0)
            .when(named & (F.col("plain") == 1), 0.0))


def train(labelled: DataFrame, features: list[str], sample: int = SAMPLE) -> PipelineModel | None:
    """Fit the forest on about ``sample`` different findings with a ``label`` of 1 or 0; None unless both occur."""
    different = labelled.select("value", "before", "label", *features).dropDuplicates(["value", "before"])
    size = different.count()
    drawn = saved(different.where(unit_hash("value", "before", seed=6) < F.lit(sample / max(size, 1)))
                  .select("label", *features).repartition(max(1, sample // 25_000)))
    if drawn.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), forest]).fit(drawn)


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of the texts with ``score``, the probability of a secret, and ``is_secret``.

    ``labelled`` may hold findings that reviewers have judged: ``text``, ``value`` and ``label`` (1 secret, 0 not);
    then the forest judges every candidate.  Without it, the forest judges those whose form leaves doubt.
    If the labels don't show both kinds, the forms alone decide and doubtful candidates count as secrets.
    """
    words = common_words(docs)
    found = saved(add_features(find_candidates(docs), words).withColumn("label", form_label()))
    if labelled is None:
        model = train(found.where("label in (0, 1)"), SHAPE)
    else:
        judged = find_candidates(labelled.select("text", F.col("value").alias("_judged"), F.col("label").alias("_label")))
        model = train(add_features(judged.where("value = _judged"), words).withColumn("label", F.col("_label"))
                      .where("label in (0, 1)"), FEATURES)
    if model is None:
        scored = found.withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        # Half a vote for either side: agreement of all trees is no certainty.
        learned = (F.get(vector_to_array("probability"), F.lit(1)) * TREES + 0.5) / (TREES + 1)
        scored = model.transform(found).withColumn("score", F.coalesce("label", learned) if labelled is None else learned)
    return (scored.withColumn("is_secret", F.col("score") >= 0.5)
            .drop("label", "features", "rawPrediction", "probability", "prediction", "named", *FEATURES))


def _without(secrets: Column, text: Column, blocks: Column) -> Column:
    """The text with the secrets, which are in order and don't overlap, replaced at their places."""
    def behind(secret: Column) -> Column:
        return F.coalesce(secret["position"] + secret["length"], F.lit(1))

    def piece(secret: Column, i: Column) -> Column:
        start = behind(F.get(secrets, i - 1))
        return F.concat(_span(blocks, start, secret["position"] - start), F.lit(REPLACEMENT))

    end = behind(F.element_at(secrets, -1))
    return F.concat(F.array_join(F.transform(secrets, piece), ""), _span(blocks, end, F.length(text) + 1 - end))


def redact(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced; ``n_chars``, if there, is counted anew.

    Secrets are replaced where they were found, and those that can't be ordinary words wherever else the text has
    them.  The second takes one pass over the text for each different secret in it.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "text",
                        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("key"))
    secrets = (scan(keyed.select("key", "text"), labelled).where("is_secret").groupBy("key")
               .agg(F.sort_array(F.collect_set(F.struct("position", F.length("value").alias("length"), "value")))
                    .alias("secrets")))
    telling = F.filter("secrets", lambda x: (x["length"] >= 16) | (x["length"] >= 6) & x["value"].rlike(r"[^\p{L}\s]"))
    again = F.array_sort(F.array_distinct(F.transform(
        telling, lambda x: F.struct((-x["length"]).alias("order"), x["value"].alias("value")))))
    joined = join_lookup(keyed, saved(secrets), "key").withColumn(
        "blocks", F.when(F.col("secrets").isNotNull(), _blocks("text")))
    clean = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(F.aggregate(
        again["value"], _without(F.col("secrets"), F.col("text"), F.col("blocks")),
        lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT))))
    out = joined.select("row", F.col("secrets").isNotNull().alias("changed"), clean.alias("clean"))
    counted = F.when(F.col("changed"), F.length("clean")).otherwise(F.col("row")["n_chars"]) if "n_chars" in docs.columns else None
    new = {"text": F.col("clean"), "n_chars": counted}
    return out.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c)
                        for c in docs.columns])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in all documents and whether it is a secret."""
    return scan(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "position", "value", "score", "is_secret")
