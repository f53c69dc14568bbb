"""Categorisation cascade: keyword rules, a learned model and a language model.

Stage 1 joins the whole-word spans of each ticket with the keyword rules.
Stage 2 is an MLlib pipeline (hashed term frequencies, IDF, multinomial
logistic regression). Stage 3 validates a language model's category replies.
The cascade routes each ticket to the first stage that is confident enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.functions.masking import mask_sensitive
from servicelens.sources.store import written

# The label set of the categorisation cascade.
LABELS = (
    "Application",
    "Network",
    "Hardware",
    "Database",
    "Security",
    "Performance",
    "Access Management",
    "Storage",
    "Backup & Recovery",
    "Email & Communication",
    "Infrastructure",
    "Software",
    "Other",
)

KEYWORD_TEXT_COLUMNS = ("short_description", "service_offering", "assignment_group")
CASCADE_THRESHOLD = 0.6
MODEL_SETTINGS = {"num_features": 1 << 12, "reg": 0.01, "max_iter": 30}
LLM_CONFIDENCE, LLM_FALLBACK_CONFIDENCE, LLM_FALLBACK_LABEL = 0.85, 0.5, "Other"


def keyword_text(available=None) -> Column:
    """Short description, service offering and assignment group, lower-cased, white space collapsed."""
    cols = [c for c in KEYWORD_TEXT_COLUMNS if available is None or c in available]
    joined = F.concat_ws(" ", *[F.col(c) for c in cols])
    return F.regexp_replace(F.lower(joined), r"(?U)\s+", " ")


def normalized_rules(rules: DataFrame) -> DataFrame:
    """Keywords trimmed, lower-cased and white space collapsed; repeats keep their greatest weight."""
    kw = F.regexp_replace(F.lower(C.strip("keyword")), r"(?U)\s+", " ")
    return (
        rules.select("category", kw.alias("keyword"), F.col("weight").cast("bigint").alias("weight"))
        .where(F.col("keyword") != "")
        .groupBy("category", "keyword")
        .agg(F.max("weight").alias("weight"))
    )


_ALNUM = r"[\p{L}\p{Nd}]"


def _whole_word(keyword: Column) -> Column:
    """Pattern of a keyword with no letter or digit directly before or after it."""
    escaped = F.regexp_replace(keyword, r"([^\p{L}\p{Nd} ])", r"\\$1")
    return F.concat(F.lit(f"(?<!{_ALNUM})"), escaped, F.lit(f"(?!{_ALNUM})"))


def _numbers_to(n: Column) -> Column:
    """0, 1, ... n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def keyword_matches(t: DataFrame, rules: DataFrame, keys: tuple[str, ...] = ("number",)) -> DataFrame:
    """(*keys, category, keyword, weight) for every rule that matches a ticket, by an equi-join.

    A match begins and ends with whole runs of letters and digits, but for punctuation at a
    keyword's edges. So each ticket emits the spans of w consecutive runs for every run count
    w of the keywords, and these meet the rules. Keywords without letters or digits meet the
    tickets that have their first character. Rules with punctuation at an edge are then
    checked against the text.
    """
    core = F.regexp_replace("keyword", r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$", "")
    norm = normalized_rules(rules).withColumns({
        "w": F.size(F.regexp_extract_all("keyword", F.lit(f"{_ALNUM}+"), 0)),
        "span": F.when(core == "", F.substring("keyword", 1, 1)).otherwise(core),
        "edged": core != F.col("keyword"),
    })
    widths = sorted(r["w"] for r in norm.select("w").distinct().collect())
    pieces = F.regexp_extract_all("text", F.lit(f"{_ALNUM}+|[^\\p{{L}}\\p{{Nd}}]+"), 0)
    docs = t.select(*keys, keyword_text(t.columns).alias("text")).withColumn("pieces", pieces)
    docs = docs.withColumn("runs", F.filter(_numbers_to(F.size("pieces")), lambda i: F.get("pieces", i).rlike("^" + _ALNUM)))

    def spans_of(w: int) -> Column:
        def span(k: Column) -> Column:
            first, last = F.get("runs", k), F.get("runs", k + w - 1)
            return F.struct(F.lit(w).alias("w"), F.array_join(F.slice("pieces", first + 1, last - first + 1), "").alias("span"))

        if w == 0:
            marks = F.array_distinct(F.split(F.regexp_replace("text", _ALNUM, ""), ""))
            return F.transform(marks, lambda c: F.struct(F.lit(0).alias("w"), c.alias("span")))
        return F.transform(_numbers_to(F.size("runs") - w + 1), span)

    none = F.array().cast("array<struct<w:int,span:string>>")
    spans = docs.select(*keys, F.inline(F.array_distinct(F.concat(none, *map(spans_of, widths)))))
    hits = spans.join(norm, ["w", "span"]).select(*keys, "category", "keyword", "weight", "edged")
    exact = hits.where(~F.col("edged")).drop("edged")
    checked = hits.where("edged").drop("edged").join(docs.select(*keys, "text"), list(keys))
    return exact.unionByName(checked.where(F.rlike("text", _whole_word(F.col("keyword")))).drop("text"))


def with_keyword_scores(t: DataFrame, rules: DataFrame, out: str = "_kw", keys: tuple[str, ...] = ("number",)) -> DataFrame:
    """Add struct `out` = (category, confidence): the top-scoring category (ties by name) and
    its share of all matched weight. `keys` identify a row of `t`.
    """
    scores = keyword_matches(t, rules, keys).groupBy(*keys, "category").agg(F.sum("weight").alias("score"))
    per = scores.groupBy(*keys).agg(
        F.min(F.struct((-F.col("score")).alias("_first"), "category", "score")).alias("_best"), F.sum("score").alias("_total")
    )
    confidence = F.coalesce(F.try_divide(F.col("_best.score"), F.col("_total")), F.lit(0.0)).cast("double")
    found = F.struct(F.when(F.col("_total") > 0, F.col("_best.category")).alias("category"), confidence.alias("confidence"))
    return t.join(per, list(keys), "left").select(*[t[c] for c in t.columns], found.alias(out))


def keyword_classify(t: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ticket: top keyword category and confidence."""
    s = with_keyword_scores(t.select(*[c for c in t.columns if c in ("number",) + KEYWORD_TEXT_COLUMNS]), rules)
    return s.select("number", "_kw.category", "_kw.confidence", F.lit("Keyword").alias("classification_method"))


def validate_reply(reply: Column) -> Column:
    """struct(predicted_category, confidence) from a raw model reply."""
    stripped = C.strip(reply)
    ok = F.coalesce(stripped.isin(*LABELS), F.lit(False))
    return F.struct(
        F.when(ok, stripped).otherwise(F.lit(LLM_FALLBACK_LABEL)).alias("predicted_category"),
        F.when(ok, F.lit(LLM_CONFIDENCE)).otherwise(F.lit(LLM_FALLBACK_CONFIDENCE)).alias("confidence"),
    )


def llm_classify(latest_classify_replies: DataFrame) -> DataFrame:
    """Validated category per ticket from the newest logged classify reply (any status)."""
    v = validate_reply(F.col("reply"))
    return latest_classify_replies.select(
        F.col("subject").alias("number"),
        v["predicted_category"].alias("predicted_category"),
        v["confidence"].alias("confidence"),
        F.lit("LLM").alias("classification_method"),
    )


def classify_prompt(available=None) -> Column:
    """Prompt asking a language model for exactly one label, built from the three ticket fields."""
    def field(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("N/A")) if available is None or c in available else F.lit("N/A")

    return F.concat(
        F.lit("Classify this IT service ticket into exactly one of these categories: "),
        F.lit(", ".join(LABELS)),
        F.lit(".\nDescription: "), field("short_description"),
        F.lit("\nService offering: "), field("service_offering"),
        F.lit("\nAssignment group: "), field("assignment_group"),
        F.lit("\nAnswer with the category name only."),
    )


def undecided(t: DataFrame, rules: DataFrame, decisions: DataFrame, threshold: float = CASCADE_THRESHOLD) -> DataFrame:
    """Tickets that neither keywords nor an earlier decision categorise with enough confidence."""
    confidence = F.col("confidence")
    settled = decisions.where(
        (F.col("classification_method") == "LLM") | ((confidence >= threshold) & ~F.isnan(confidence))
    ).select("number")
    open_ = with_keyword_scores(t, rules).where(F.col("_kw.confidence") < threshold).select(t.columns)
    return open_.join(settled, "number", "left_anti")


def _masked_texts() -> list[Column]:
    return [mask_sensitive(c).alias(c) for c in KEYWORD_TEXT_COLUMNS]


def masked_groups(t: DataFrame) -> DataFrame:
    """Distinct masked texts with their number of tickets, and the prompt that asks for a category."""
    groups = t.select(*_masked_texts()).groupBy(*KEYWORD_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("tickets"))
    return groups.withColumn("prompt", classify_prompt())


def judged_replies(answered: DataFrame) -> DataFrame:
    """masked_groups with a model's reply to each, as category and confidence."""
    v = validate_reply(F.col("reply"))
    return answered.select(
        *KEYWORD_TEXT_COLUMNS, "tickets", v["predicted_category"].alias("category"), v["confidence"].alias("confidence")
    )


def answers_by_ticket(t: DataFrame, judged: DataFrame) -> DataFrame:
    """The decision on every ticket whose masked text the model was asked about."""
    masked = t.select("number", *_masked_texts()).alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"j.{c}")) for c in KEYWORD_TEXT_COLUMNS]
    return masked.join(judged.alias("j"), same).select(
        "number", F.col("category").alias("predicted_category"), "confidence", F.lit("LLM").alias("classification_method")
    )


# ---------------------------------------------------------------- learned model


def labelled(t: DataFrame) -> DataFrame:
    """Tickets whose stripped category is one of the labels, with a text column for the model."""
    lab = C.clean_category()
    return t.select(
        "number", keyword_text(t.columns).alias("text"), F.when(lab.isin(*LABELS), lab).alias("label")
    )


def build_pipeline(num_features: int, reg: float, max_iter: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer

    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            indexer,
            LogisticRegression(
                featuresCol="features", labelCol="label_idx", family="multinomial", regParam=reg, maxIter=max_iter
            ),
        ]
    )


def fit_model(train: DataFrame):
    return build_pipeline(**MODEL_SETTINGS).fit(train.where(F.col("label").isNotNull()))


def with_predictions(model, df: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """`df` plus <prefix>predicted_category and <prefix>confidence (top probability).

    The fitted stages are narrow projections that keep every input column, so
    predictions are attached to each row without a join (rows may repeat a number).
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import StringIndexerModel
    from pyspark.ml.functions import vector_to_array

    labels = next(s for s in model.stages if isinstance(s, StringIndexerModel)).labels
    # Scoring skips the label indexer, which would drop unlabelled rows.
    scorer = PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])
    staged = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
    scored = scorer.transform(staged)
    names = F.array(*[F.lit(x) for x in labels])
    out = scored.withColumn(f"{prefix}predicted_category", F.element_at(names, F.col("prediction").cast("int") + 1)).withColumn(
        f"{prefix}confidence", F.array_max(vector_to_array("probability"))
    )
    out = out.drop("words", "tf", "features", "rawPrediction", "probability", "prediction")
    return out.withColumnRenamed("text", text_col) if text_col != "text" else out


def predict(model, t_text: DataFrame) -> DataFrame:
    """number, predicted_category, confidence (top probability) for every row of (number, text)."""
    return with_predictions(model, t_text).select(
        "number", "predicted_category", "confidence", F.lit("ML").alias("classification_method")
    )


def holdout_split(lab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows: number not ending in 0; held-out rows: number ending in 0."""
    held = F.col("number").endswith("0")
    return lab.where(~held), lab.where(held)


# ---------------------------------------------------------------- cascade


#: The method of tickets that no stage has settled.
UNANSWERED = "None"


def cascade(
    t: DataFrame,
    rules: DataFrame,
    model,
    llm: DataFrame | None,
    threshold: float = CASCADE_THRESHOLD,
    keys: tuple[str, ...] = ("number",),
) -> DataFrame:
    """Ticket columns plus predicted_category, classification_method and confidence.

    `keys` identify a row of `t`. Keyword scores join on them and are written once;
    only the tickets they leave open go to the model and, by a many-to-one join on
    number, to the language model's replies. Tickets that no stage settles have
    method UNANSWERED and no category.
    """
    scored = written(with_keyword_scores(t, rules, keys=keys), "keyword-scores")
    sure = F.col("_kw.category").isNotNull() & (F.col("_kw.confidence") >= threshold)
    settled = scored.where(sure).select(
        *t.columns, F.col("_kw.category").alias("predicted_category"), F.lit("Keyword").alias("classification_method"), F.col("_kw.confidence").alias("confidence")
    )
    left = scored.where(~F.coalesce(sure, F.lit(False))).drop("_kw").withColumn("_ml_text", keyword_text(t.columns))
    left = with_predictions(model, left, "_ml_text", "_ml_")
    replies = t.sparkSession.createDataFrame([], "number string, predicted_category string, confidence double") if llm is None else llm
    left = left.join(replies.select("number", F.col("predicted_category").alias("_llm_cat"), F.col("confidence").alias("_llm_conf")), "number", "left")
    ml_ok = F.coalesce(F.col("_ml_confidence") >= threshold, F.lit(False))
    decided = left.select(
        *t.columns,
        F.when(ml_ok, F.col("_ml_predicted_category")).otherwise(F.col("_llm_cat")).alias("predicted_category"),
        F.when(ml_ok, "ML").when(F.col("_llm_cat").isNotNull(), "LLM").otherwise(UNANSWERED).alias("classification_method"),
        F.when(ml_ok, F.col("_ml_confidence")).otherwise(F.col("_llm_conf")).cast("double").alias("confidence"),
    )
    return settled.unionByName(decided)


def with_answers(categorised: DataFrame, answers: DataFrame) -> DataFrame:
    """Cascade results with a model's answers in place of UNANSWERED."""
    decision = ("predicted_category", "classification_method", "confidence")
    new = answers.select("number", F.struct(*decision).alias("_answer"))
    return categorised.join(new, "number", "left").select(
        *[F.coalesce(F.col("_answer")[c], F.col(c)).alias(c) if c in decision else F.col(c) for c in categorised.columns]
    )
