"""Document quality from the text itself and from the site and path it lies on.

Two logistic models, fitted on labelled documents, give each text its evidence:
the odds that it is of good quality and that it is toxic.  The evidence of all
documents is then averaged per site and per path.  A path's rate is shrunk
toward its site's, and a site's toward the global rate, by as many pseudo
documents as the spread between the groups warrants (method of moments), so a
site with three pages hardly moves while one with thousands speaks for itself.
The shrunk rate replaces the global one as prior odds of each document.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir
from commentlab.sources.tables import table

#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 20_000
#: Groups up to this number travel to every task; more are joined by shuffle.
BROADCAST_GROUPS = 1_000_000
#: Tokens a model may weigh: those in most of the sample's documents.
VOCABULARY = 1 << 15
#: Documents that must have a token for it to count, and labelled documents needed at all.
LEAST_ROWS = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = "!#$%&*+/<=>@\\^_{|}~"
_EDGE = 0.001


def _share(text: Column, letters: str) -> Column:
    size = F.length(text)
    return F.floor(20 * (size - F.length(F.translate(text, letters, ""))) / F.greatest(size, F.lit(1)))


def text_tokens(text: Column) -> Column:
    """The lower-case words of a text, and tokens that describe its shape: shares
    of capitals, of symbols and of distinct words, and its length.  Every text has
    the token ``#text``, so no vocabulary is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"[^\p{L}]+")
    distinct = F.floor(10 * F.size(F.array_distinct(words)) / F.size(words))
    length = F.floor(F.log2(F.size(words)))
    return F.concat(
        words,
        F.array(
            F.lit("#text"),
            F.concat(F.lit("#upper "), _share(text, _UPPER)),
            F.concat(F.lit("#symbol "), _share(text, _SYMBOLS)),
            F.concat(F.lit("#distinct "), distinct, F.lit(" "), F.least(length, F.lit(6))),
            F.concat(F.lit("#length "), length),
        ),
    )


def fit_evidence(labelled: DataFrame, labels: list[str], text_col: str = "text") -> PipelineModel:
    """A vocabulary and, for each 0/1 column of ``labels``, a sparse logistic model over
    it that adds column ``p_<label>``.  A label of one class gives a constant model."""
    tokens = labelled.select(*labels, text_tokens(F.col(text_col)).alias("tokens")).coalesce(8).checkpoint()
    words = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=VOCABULARY, minDF=LEAST_ROWS, binary=True)
    vocabulary = words.fit(tokens)
    features = vocabulary.transform(tokens).drop("tokens").persist()
    models = [
        LogisticRegression(
            labelCol=label,
            probabilityCol=f"p_{label}",
            rawPredictionCol=f"raw_{label}",
            predictionCol=f"is_{label}",
            regParam=0.0005,
            elasticNetParam=1.0,
            maxIter=60,
            tol=1e-5,
        ).fit(features)
        for label in labels
    ]
    features.unpersist()
    return PipelineModel([vocabulary, *models])


def score_evidence(docs: DataFrame, model: PipelineModel, labels: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the probability of each label by the text alone."""
    kept = [c for c in docs.columns if c != text_col]
    scored = model.transform(docs.select(*kept, text_tokens(F.col(text_col)).alias("tokens")))
    return scored.select(*kept, *[vector_to_array(f"p_{c}")[1].alias(c) for c in labels])


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, total: str, n: str, parent: Column, out: str) -> DataFrame:
    """Add ``out``: the group's rate, shrunk toward ``parent``.

    The groups' spread beyond what chance gives them sets the number of pseudo
    documents: the less the groups differ, the more a group is held to its parent.
    """
    rate = F.col(total) / F.col(n)
    noise = F.greatest(parent * (1 - parent), F.lit(1e-9))
    moments = groups.agg(
        F.sum(F.col(n) * (rate - parent) ** 2).alias("between"),
        F.sum(noise).alias("chance"),
        F.sum(F.col(n) * noise).alias("scale"),
    ).first()
    excess = max((moments["between"] or 0.0) - (moments["chance"] or 0.0), 0.0)
    weight = min((moments["scale"] or 0.0) / excess if excess else 1e6, 1e6)
    return groups.withColumn(out, (F.col(total) + weight * parent) / (F.col(n) + weight))


def site_posteriors(evidence: DataFrame, labels: list[str], site: str, path: str) -> DataFrame:
    """``evidence`` with each label's probability replaced by its posterior under the
    shrunk rate of the row's path.  Null sites and paths are groups like any other."""
    labels = list(labels)
    total = evidence.agg(*[F.avg(c).alias(c) for c in labels]).first()
    names = {c: f"_sum_{c}" for c in labels}
    paths = (
        evidence.groupBy(F.col(site).alias("_site"), F.col(path).alias("_path"))
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(s) for c, s in names.items()])
        .checkpoint()
    )
    sites = paths.groupBy("_site").agg(F.sum("_n").alias("_n"), *[F.sum(s).alias(s) for s in names.values()])
    for c, s in names.items():
        sites = _shrunk(sites, s, "_n", F.lit(total[c] or 0.0), f"_site_{c}")
    sites = sites.select(F.col("_site").alias("_of"), *[f"_site_{c}" for c in labels])
    priors = paths.join(sites, F.col("_site").eqNullSafe(F.col("_of"))).drop("_of").checkpoint()
    for c, s in names.items():
        priors = _shrunk(priors, s, "_n", F.col(f"_site_{c}"), f"_prior_{c}")
    priors = priors.select("_site", "_path", *[f"_prior_{c}" for c in labels])
    if paths.count() <= BROADCAST_GROUPS:
        priors = F.broadcast(priors)
    joined = evidence.join(
        priors, F.col(site).eqNullSafe(F.col("_site")) & F.col(path).eqNullSafe(F.col("_path")), "left"
    )
    for c in labels:
        odds = _odds(F.col(c)) - _odds(F.lit(total[c] or 0.0)) + _odds(F.col(f"_prior_{c}"))
        joined = joined.withColumn(c, 1 / (1 + F.exp(-odds)))
    return joined.select(*evidence.columns)


def classify_documents(
    docs: DataFrame, labelled: DataFrame, site: str = "source", path: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """``id_col, quality, toxic, keep`` of every document.

    ``labelled`` holds ``id_col`` and the 0/1 columns ``quality`` and ``toxic``; up
    to ``SAMPLE_ROWS`` of its rows, by hash of the id, are used to fit the text
    models.  A document is kept if it is more likely good than not and more
    likely clean than toxic.  A null text counts as empty, and labelled rows with
    a null are left out.  With fewer than ``LEAST_ROWS`` labelled documents every
    probability is null and every document is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = ["quality", "toxic"]
    sample = labelled.select(id_col, *labels).dropna().orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS)
    texts = docs.select(id_col, "text").join(F.broadcast(sample), id_col)
    plain = docs.select(id_col, F.col(site).alias("_at_site"), F.col(path).alias("_at_path"), "text")
    if texts.limit(LEAST_ROWS).count() < LEAST_ROWS:
        nothing = F.lit(None).cast("double")
        return docs.select(id_col, nothing.alias("quality"), nothing.alias("toxic"), F.lit(True).alias("keep"))
    evidence = score_evidence(plain, fit_evidence(texts, labels), labels).checkpoint()
    return site_posteriors(evidence, labels, "_at_site", "_at_path").select(
        id_col, *labels, ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("keep")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of each document, with its source as site and the
    language section of the source as path: ``doc_id, quality, toxic, keep``."""
    return classify_documents(table(spark, root, "documents"), table(spark, root, "labels"))
