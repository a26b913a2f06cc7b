"""Find credentials in texts and sort out the false positives with a random forest.

A candidate is a long token that mixes letters and digits.  Each gets
features of its own form (length, how often its characters change kind,
variety, share of dictionary words) and of its surroundings (the word before
it, an assignment or quotes around it, whether it looks like part of a path
or address).  The forest learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.session import run_dir

#: A token of 12 or more characters with the 40 characters before it and the 12 behind it.
CANDIDATE = r"(?s)(?<![A-Za-z0-9+/_\-.@:])(?=[A-Za-z0-9+/_\-.@:=]{0,400}?[0-9])[A-Za-z0-9+/_\-.@:]{12,}={0,2}"

#: Words that announce a credential.
NAMES = r"(?i)(token|secret|passw(or)?d|pwd|api[_-]?key|access[_-]?key|auth|bearer|credential|private[_-]?key)"

#: Openings of credentials that their issuers fix.
ISSUED = r"^(AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|sk-|sk_live_|xox[abprs]-|AIza|eyJ)"

#: Common short words and syllables; real words are covered by them, random strings are not.
DICTIONARY = ("the|and|ing|ion|tion|ent|for|her|ter|hat|ere|ate|his|con|res|ver|all|ons|nce|men|ith|ted|ers|pro|thi|wit|are|ess|not|ive|"
              "que|les|des|ment|est|der|die|und|ein|ich|sch|gen|los|las|ado|cion|example|test|sample|mail|user|http|www|com|html|image|file")

FEATURES = ["length", "changes", "variety", "digits", "capitals", "hexadecimal", "covered", "named", "issued", "assigned", "quoted", "path", "address"]


def _share(part: Column, whole: Column) -> Column:
    return F.length(part) / F.greatest(F.length(whole), F.lit(1))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start, token`` and features of each candidate in ``text``; ``start`` counts characters from 0.

    Texts that are null or hold no candidate give no row.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(r"[0-9]"))
    # Cutting the text at candidates gives their places without a search for each.
    tokens = F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), F.lit(1))
    between = F.split("text", CANDIDATE, -1)
    rows = (found.select("doc_id", tokens.alias("tokens"), between.alias("between")).where(F.size("tokens") > 0)
            .select("doc_id", F.expr("""explode(aggregate(sequence(0, size(tokens) - 1),
                named_struct('at', 0L, 'out', cast(array() as array<struct<start: bigint, token: string, before: string, after: string>>)),
                (s, i) -> named_struct('at', s.at + length(between[i]) + length(tokens[i]),
                    'out', concat(s.out, array(named_struct('start', s.at + length(between[i]), 'token', tokens[i],
                        'before', right(between[i], 40), 'after', left(between[i + 1], 12))))), s -> s.out))""").alias("c"))
            .select("doc_id", "c.*"))
    token = F.col("token")
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0"), "=", "")
    flag = lambda condition: condition.cast("double")
    return rows.select(
        "doc_id", "start", "token",
        F.length(token).cast("double").alias("length"),
        _share(F.regexp_replace(kinds, r"(.)\1*", "x"), token).alias("changes"),
        (F.size(F.array_distinct(F.split(token, ""))) / F.length(token)).alias("variety"),
        _share(F.regexp_replace(token, "[^0-9]", ""), token).alias("digits"),
        _share(F.regexp_replace(token, "[^A-Z]", ""), token).alias("capitals"),
        flag(token.rlike("^([0-9a-f]+|[0-9A-F]+)$") & token.rlike("[A-Fa-f]")).alias("hexadecimal"),
        (1 - _share(F.regexp_replace(F.lower(token), DICTIONARY, ""), token)).alias("covered"),
        flag(F.col("before").rlike(NAMES + r"[\"']?\s*[:= ]*\s*[\"']?$")).alias("named"),
        flag(token.rlike(ISSUED)).alias("issued"),
        flag(F.col("before").rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).alias("quoted"),
        flag(token.rlike(r"/[^/]+/|\.[a-z]{2,4}$")).alias("path"),
        flag(token.rlike(r"@|^\d{1,3}(\.\d{1,3}){3}$|://|^[\d.:-]+$")).alias("address"))


def label_findings(found: DataFrame) -> DataFrame:
    """Findings that their own form settles, with ``label`` 1 (credential) or 0; the doubtful ones are left out.

    A credential has an issuer's opening, or is a random string assigned to a
    credential's name.  Addresses, plain numbers, paths and tokens made of
    words are none.
    """
    random = (F.col("digits") > 0.1) & (F.col("changes") > 0.2) & (F.col("covered") < 0.4) & (F.col("length") >= 16)
    positive = random & (F.col("address") == 0) & ((F.col("issued") == 1) | ((F.col("named") == 1) & (F.col("assigned") == 1)))
    negative = (F.col("address") == 1) | ((F.col("named") == 0) & (F.col("issued") == 0) & ((F.col("path") == 1) | (F.col("covered") > 0.5) | (F.col("changes") < 0.1)))
    return found.withColumn("label", F.when(positive, 1.0).when(negative, 0.0)).where("label is not null")


def train(findings: DataFrame, sample_rows: int = 20_000, trees: int = 30, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on labelled findings (:data:`FEATURES` and ``label``).

    At most about ``sample_rows`` of each label are used.  With only one
    label there is nothing to tell apart: the answer is None.

    The model is written to the shared folder and read back: a freshly fitted
    one keeps its training summary, and with it the session, which cannot be
    sent to executors once a write has been observed in it.
    """
    counts = {r["label"]: r["n"] for r in findings.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    sample = findings.sampleBy("label", {k: min(1.0, sample_rows / n) for k, n in counts.items()}, seed)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed)]
    path = run_dir(findings.sparkSession, "credential-forest")
    Pipeline(stages=stages).fit(sample).save(path)
    return PipelineModel.load(path)


def credentials(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Candidates that the forest takes for credentials: ``doc_id, start, token, score``.

    Without a model every candidate counts that a credential's name or an issuer's opening announces.
    """
    if model is None:
        return found.where("issued = 1 or named = 1").select("doc_id", "start", "token", F.lit(1.0).alias("score"))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", "token", "score")


def scan(docs: DataFrame) -> DataFrame:
    """Credentials in ``docs``, with a forest trained on those of its own findings that their form settles."""
    from skyfold.llm.storage import stored

    found = stored(candidates(docs), "credential-candidates")
    return credentials(found, train(label_findings(found)))


def redact(docs: DataFrame, hits: DataFrame, mark: str = "[credential]") -> DataFrame:
    """``docs`` with each found token replaced by ``mark``; other columns and rows stay as they are."""
    spans = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("token").alias("hit_tokens"))
    joined = docs.join(spans, docs.doc_id == spans.hit_id, "left")
    clean = F.when(F.col("hit_tokens").isNull(), docs.text).otherwise(
        F.expr("aggregate(hit_tokens, text, (t, x) -> replace(t, x, '" + mark + "'))"))
    return joined.select(*[clean.alias("text") if c == "text" else docs[c] for c in docs.columns])
