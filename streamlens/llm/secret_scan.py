"""Scan texts for leaked secrets and let a random forest remove false positives.

Every value assigned to a credential's name is a candidate, and so is any long run
of letters, digits and a few signs. Most are no secrets: card numbers, ids, file
names, long words. The forest judges
each one by its length, how often letters, digits and cases alternate in it, how
much of it dictionary words cover, the path it was found under and the words
beside it. It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import written_table

MASK = "[secret]"
# What announces a credential, up to the value itself.
CREDENTIAL_NAME = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|api_?key|access_?key)"
_ASSIGNS = r"[\"']?\s*[:=]"
_ASSIGNMENT = rf"{CREDENTIAL_NAME}{_ASSIGNS}+>?\s*[\"']?"
# Up to the closing quote, or else to white space without the punctuation of the sentence around it.
_VALUE = r"""(?<=")[^"\n]*+(?=")|(?<=')[^'\n]*+(?=')|\S*[^\s"'.,;:)\]}>]"""
# A long run ends where an assignment begins, as in DATABASE_SERVER_PASSWORD=...
_SIGN = r"[A-Za-z0-9+/_\-]"
_RUN = (rf"(?<!{_SIGN})(?:{_SIGN}{{16,}}?(?={CREDENTIAL_NAME}{_ASSIGNS})"
        rf"|{_SIGN}{{16,}}+(?!(?<={CREDENTIAL_NAME}){_ASSIGNS}))")
_CANDIDATE = rf"({_ASSIGNMENT})({_VALUE})|({_RUN})"

# Marks around candidates, of code points that no text uses: an assigned value
# stands between the first two, a run between the last two.
_OPEN, _MIDDLE, _CLOSE = _MARKS = "\ufdd0\ufdd1\ufdd2"
# Words between white space; a value in quotes belongs to one word as a whole.
_WORD = rf"\A(?=\s)|(?:[^\s{_OPEN}]++|{_OPEN}[^{_MIDDLE}]*+{_MIDDLE})++"

# Access key ids of a large cloud provider: four letters and 16 characters.
ACCESS_KEY_ID = r"^A[KS]IA[0-9A-Z]{16}$"

# The forest is fitted on at most this many labelled findings of each class; all are judged.
TRAIN_FINDINGS = 20_000
TREES, DEPTH = 20, 6
# The dictionary: the commonest words.
DICTIONARY_WORDS = 1000

FEATURES = ["length", "digits", "capitals", "transitions", "covered", "path_kind", "named", "word_before", "word_after"]


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, _CANDIDATE, f"$1{_OPEN}$2{_MIDDLE}$3{_CLOSE}")


def _unmarked(text: Column) -> Column:
    return F.translate(text, _MARKS, "")


def _candidates(word: Column) -> Column:
    hits = F.regexp_extract_all(word, F.lit(f"{_OPEN}[^{_CLOSE}]*{_CLOSE}"), F.lit(0))
    return F.transform(F.filter(hits, lambda hit: F.length(hit) > len(_MARKS)), lambda hit: F.struct(
        _unmarked(hit).alias("candidate"), (~hit.startswith(_OPEN + _MIDDLE)).alias("assigned")))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, place, part, path, before, after, candidate, assigned``: every candidate in ``text``.

    ``place`` numbers the white-space separated word that holds it (a quoted value
    counts as one word), ``part`` the candidates within that word, both from 0;
    ``before`` are the two words before and ``after`` the one after. ``assigned``
    tells values of credential names from other long runs. ``path`` names the column
    that says where a document comes from. Null and empty texts have no candidates;
    rows that repeat an id each give theirs.
    """
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    words = docs.where(F.col("text").rlike(_CANDIDATE)).select(
        "doc_id", where.alias("path"),
        F.regexp_extract_all(_marked(_unmarked(F.col("text"))), F.lit(_WORD), F.lit(0)).alias("words"))
    near = F.transform("words", lambda word, i: F.when(word.contains(_OPEN), F.struct(
        i.alias("place"), word.alias("word"))))
    found = words.select("doc_id", "path", "words", F.explode(F.filter(near, lambda w: w.isNotNull())).alias("hit"))

    def neighbour(distance: int) -> Column:
        return _unmarked(F.coalesce(F.get("words", F.col("hit.place") + distance), F.lit("")))

    return found.select(
        "doc_id", "path", "hit.place", F.concat_ws(" ", neighbour(-2), neighbour(-1)).alias("before"),
        neighbour(1).alias("after"), F.posexplode(_candidates(F.col("hit.word"))).alias("part", "found")).select(
        "doc_id", "place", "part", "path", "before", "after", "found.candidate", "found.assigned")


def common_words(*texts: Column, docs: DataFrame) -> list[str]:
    """The commonest words of ``texts`` over all rows of ``docs``."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit("([a-z]{2,})"))).alias("word"))
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return [row["word"] for row in rows] or [""]


def _with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    size = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    runs = F.filter(F.regexp_extract_all(F.lower("candidate"), F.lit("([a-z]{2,})")), lambda run: run.isin(dictionary))
    values = [size.cast("double"), share("[0-9]"), share("[A-Z]"), share("[a-z]+|[A-Z]+|[0-9]+"),
              F.aggregate(runs, F.lit(0), lambda total, run: total + F.length(run)) / size,
              F.pmod(F.xxhash64("path"), F.lit(16)).cast("double"),
              F.col("assigned").cast("double"),
              F.pmod(F.xxhash64(F.element_at(F.split("before", " "), -1)), F.lit(32)).cast("double"),
              F.pmod(F.xxhash64("after"), F.lit(32)).cast("double")]
    return findings.withColumns({name: value for name, value in zip(FEATURES, values)})


def _certain_label() -> Column:
    value = F.col("candidate")
    mixed = value.rlike("[A-Za-z]") & value.rlike(r"[^A-Za-z\s]") | value.rlike(r"^\S{16,}$")
    plain = value.rlike(r"^[0-9_\-]+$") | value.rlike(r"[a-z]{12,}")
    secret = F.col("assigned") & mixed | value.rlike(ACCESS_KEY_ID)
    return F.when(secret, 1.0).when(~F.col("assigned") & plain, 0.0)


def certain_labels(findings: DataFrame) -> DataFrame:
    """``findings`` that a rule can label for certain, with ``label`` 1 for secrets and 0 for others.

    Certain secrets are access key ids and those values of credential names that are
    long or mix letters with other characters; certain non-secrets are plain
    numbers and long words that no such name announces.
    """
    return findings.withColumn("label", _certain_label()).where("label is not null")


class Forest:
    """A fitted forest with its dictionary. ``model`` is None if the labels held
    a single class, from which no forest can learn; rules then judge each finding."""

    def __init__(self, dictionary: list[str], model: PipelineModel | None):
        self.dictionary, self.model = dictionary, model


def train_forest(labelled: DataFrame, dictionary: list[str] | None = None, seed: int = 7) -> Forest:
    """Fit a random forest on labelled findings (``label`` 0 or 1).

    ``dictionary`` are the corpus's ``common_words``; by default those beside the findings.

    Each class has its own sample, and the rarer one's findings are repeated until
    both weigh about the same, so that a few secrets among many numbers count.
    """
    samples = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "place", "part"), "candidate")
               .limit(TRAIN_FINDINGS) for label in (0, 1)]
    sample = written_table(samples[0].unionByName(samples[1]), "labelled-findings")
    if dictionary is None:
        dictionary = common_words(F.col("before"), F.col("after"), docs=labelled)
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Forest(dictionary, None)
    rarer = min(sizes, key=sizes.get)
    times = F.when(F.col("label") == rarer, round(max(sizes.values()) / sizes[rarer])).otherwise(1)
    sample = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featuresCol="features", labelCol="label")
    ready = vectors.transform(_with_features(sample, dictionary))
    return Forest(dictionary, PipelineModel([vectors, trees.fit(ready)]))


def judge(findings: DataFrame, forest: Forest) -> DataFrame:
    """``findings`` with ``score`` (0 to 1) and ``is_secret`` (a score of 0.5 or more)."""
    if forest.model is None:
        scored = findings.withColumn("score", F.coalesce(_certain_label(), F.col("assigned").cast("double")))
    else:
        scored = forest.model.transform(_with_features(findings, forest.dictionary)).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.select(*findings.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    A secret that could be an ordinary word or number is replaced only where it is a
    candidate, any other wherever it stands.
    ``n_chars`` follows the new text where there is such a column. All other
    documents and columns stay as they are.
    """
    secrets = judged.where("is_secret").groupBy("doc_id").agg(F.collect_set("candidate").alias("secrets"))
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    longest_first = F.coalesce(longest_first, F.array().cast("array<string>"))
    unlike_words = F.filter(longest_first, lambda s: (F.length(s) >= 16) | (F.length(s) >= 8) & s.rlike("[A-Za-z]")
                            & s.rlike("[^A-Za-z]"))

    def in_place(text: Column, secret: Column) -> Column:
        value = F.replace(text, F.concat(F.lit(_OPEN), secret, F.lit(_MIDDLE + _CLOSE)), F.lit(MASK))
        return F.replace(value, F.concat(F.lit(_OPEN + _MIDDLE), secret, F.lit(_CLOSE)), F.lit(MASK))

    masked = F.aggregate(unlike_words, _unmarked(F.aggregate(longest_first, _marked(_unmarked(F.col("d.text"))), in_place)),
                         lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    joined = docs.alias("d").join(written_table(secrets, "secrets").alias("s"),
                                  F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left")
    new = {"text": masked, "n_chars": F.length(masked).cast("long")}
    return joined.select(*[
        F.when(F.col("s.secrets").isNotNull(), new[name]).otherwise(F.col(f"d.`{name}`")).alias(name)
        if name in new else F.col(f"d.`{name}`") for name in docs.columns])
