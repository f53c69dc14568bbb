"""Categorisation jobs: the three cascade stages and the stored cascade result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import classify as CL
from servicelens.operators.fingerprint import frame_fingerprint
from servicelens.plans.recurring import ask_model
from servicelens.plans.sqlparts import TICKETS
from servicelens.session import new_run_dir
from servicelens.sources import exports as EX
from servicelens.sources.store import complete_attempts, first_complete, new_attempt, store_root, write_once, written
from servicelens.sources.tables import decisions, latest_replies, read_table, tickets


#: Stored models and results are used again only under the same settings.
_MODEL = f"ticket-model-{CL.MODEL_SETTINGS}"
_CASCADE = f"{_MODEL}-{CL.CASCADE_THRESHOLD}"


def keyword_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    return CL.keyword_classify(tickets(spark, table_dir), read_table(spark, table_dir, "keyword_rules"))


def llm_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    replies = latest_replies(read_table(spark, table_dir, "model_replies"), "classify", ok_only=False)
    return CL.llm_classify(replies)


def trained_model(spark: SparkSession, train: DataFrame, store: str | None = None):
    """Fit the ticket model once per distinct training set and reuse it from the store."""
    from pyspark.ml import PipelineModel

    key = frame_fingerprint(train, _MODEL)
    folder = f"{store or store_root(spark)}/ticket-model/{key}"
    done = first_complete(spark, folder, "metadata/_SUCCESS")
    if done is not None:
        return PipelineModel.load(done)
    train = train.cache()  # read once per step of the fit
    model = CL.fit_model(train)
    train.unpersist()
    model.write().save(new_attempt(folder))
    return model


def ml_classify(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    t = tickets(spark, table_dir)
    lab = CL.labelled(t)
    train, _ = CL.holdout_split(lab.where(F.col("label").isNotNull()))
    model = trained_model(spark, train, store)
    return CL.predict(model, lab.select("number", "text"))


def ml_holdout_accuracy(spark: SparkSession, table_dir: str, store: str | None = None) -> float:
    t = tickets(spark, table_dir)
    lab = CL.labelled(t).where(F.col("label").isNotNull())
    train, held = CL.holdout_split(lab)
    model = trained_model(spark, train, store)
    pred = CL.predict(model, held.select("number", "text")).join(held.select("number", "label"), "number")
    r = pred.agg(F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("acc")).first()
    return float(r["acc"] or 0.0)


def ask_ticket_categories(
    spark: SparkSession, table_dir: str, model: Callable[[str], str] | None = None, ledger: str | None = None
) -> DataFrame:
    """Texts of undecided tickets with the model's category for each; null without a model.

    With a model, the decision on every such ticket is stored below the work folder.
    """
    rules = read_table(spark, table_dir, "keyword_rules")
    left = CL.undecided(tickets(spark, table_dir), rules, decisions(spark, table_dir))
    if model is None:
        return CL.masked_groups(left).drop("prompt").withColumns(
            {"category": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")}
        )
    judged = CL.judged_replies(ask_model(spark, CL.masked_groups(left), model, "ticket-categories", ledger))
    write_once(spark, CL.answers_by_ticket(left, judged), new_run_dir(spark, "ticket-decisions"))
    return judged


def categorize_incidents(
    spark: SparkSession, table_dir: str, store: str | None = None, model: Callable[[str], str] | None = None, ledger: str | None = None
) -> DataFrame:
    """Cascade every current ticket and store the result under the data fingerprint.

    The stored table is reused while the tickets, rules and logged replies are
    unchanged, so a repeated upload of the same data is not recategorised.
    Tickets that stay open go to `model`, if there is one, once per distinct masked text.
    """
    t = written(tickets(spark, table_dir), "current-tickets")
    rules = read_table(spark, table_dir, "keyword_rules")
    replies = latest_replies(read_table(spark, table_dir, "model_replies"), "classify", ok_only=False)
    key = frame_fingerprint(
        t.select("number", "updated", *CL.KEYWORD_TEXT_COLUMNS, "category").unionByName(
            replies.select(
                F.col("subject").alias("number"), F.col("received_at").alias("updated"),
                F.col("reply").alias("short_description"), F.lit(None).cast("string").alias("service_offering"),
                F.lit(None).cast("string").alias("assignment_group"), F.col("status").alias("category"),
            )
        ),
        _CASCADE,
    ) + "-" + frame_fingerprint(CL.normalized_rules(rules), "rules")
    root = store or store_root(spark)
    out = f"{root}/categorized/{key}"
    done = first_complete(spark, out)
    if done is None:
        lab = CL.labelled(t)
        train, _ = CL.holdout_split(lab.where(F.col("label").isNotNull()))
        learned = trained_model(spark, train, store)
        result = CL.cascade(t, rules, learned, CL.llm_classify(replies)).withColumn("fingerprint", F.lit(key))
        done = write_once(spark, result, out)
    categorised = spark.read.parquet(done)
    if model is None:
        return categorised
    left = categorised.where(F.col("classification_method") == CL.UNANSWERED)
    judged = CL.judged_replies(ask_model(spark, CL.masked_groups(left), model, "categorize-incidents", ledger))
    answered = CL.with_answers(categorised, CL.answers_by_ticket(left, judged))
    return spark.read.parquet(write_once(spark, answered, new_run_dir(spark, "categorized-with-model")))


def categorize_exports(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    """Categorise the records of accepted export files, each distinct record once.

    Decisions are stored by a record's content, so a re-upload in any row order reuses them.
    Other rules, replies or training tickets start a new store. A write that was stopped
    is not read; its records are categorised again.
    """
    files = read_table(spark, table_dir, "export_files")
    records = written(EX.accepted_records(EX.parse_csv_files(files)), "accepted-records")
    content = F.to_json(F.struct(*[c for c, _ in EX.INGEST_COLUMNS]), {"ignoreNullFields": "false"})
    rows = EX.standard_rows(records).withColumn("record", F.sha2(content, 256))
    rules = read_table(spark, table_dir, "keyword_rules")
    replies = CL.llm_classify(latest_replies(read_table(spark, table_dir, "model_replies"), "classify", ok_only=False))
    train, _ = CL.holdout_split(CL.labelled(tickets(spark, table_dir)).where(F.col("label").isNotNull()))
    inputs = [frame_fingerprint(x, _CASCADE)[:16] for x in (CL.normalized_rules(rules), replies, train)]
    root = f"{store or store_root(spark)}/categorized-records/{'-'.join(inputs)}"

    def stored() -> DataFrame:
        done = complete_attempts(spark, root)
        schema = "record string, predicted_category string, classification_method string, confidence double"
        return spark.read.parquet(*done).dropDuplicates(["record"]) if done else spark.createDataFrame([], schema)

    new = rows.join(stored(), "record", "left_anti").dropDuplicates(["record"])
    # Written first, because the cascade reads them several times.
    new = written(new, "new-records")
    if not new.isEmpty():
        decided = CL.cascade(new, rules, trained_model(spark, train, store), replies, keys=("record",))
        decided.select("record", "predicted_category", "classification_method", "confidence").write.parquet(new_attempt(root))
    fingerprints = EX.file_fingerprints(records).select("file_id", "fingerprint")
    return rows.join(stored(), "record").join(fingerprints, "file_id").select(
        "file_id", "row_no", "number", "predicted_category", "classification_method", "confidence", "fingerprint"
    )


# ------------------------------------------------------------------ equivalent SQL

_LABELS_SQL = ", ".join("'" + x.replace("'", "''") + "'" for x in CL.LABELS)

LLM_CLASSIFY_SQL = f"""
WITH r AS (SELECT * FROM model_replies WHERE kind = 'classify'
           QUALIFY row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, reply_id DESC) = 1),
s AS (SELECT subject, regexp_replace(reply, '^[\\s\\x{{0B}}]+|[\\s\\x{{0B}}]+$', '', 'g') AS x FROM r)
SELECT subject AS number, CASE WHEN x IN ({_LABELS_SQL}) THEN x ELSE 'Other' END AS predicted_category,
       CASE WHEN x IN ({_LABELS_SQL}) THEN 0.85 ELSE 0.5 END::DOUBLE AS confidence, 'LLM' AS classification_method
FROM s
"""

KEYWORD_CLASSIFY_SQL = f"""
WITH {TICKETS},
rules AS (SELECT category, regexp_replace(lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g') AS kw,
                 max(weight) AS w FROM keyword_rules GROUP BY 1, 2),
x AS (SELECT number, ' ' || regexp_replace(lower(concat_ws(' ', short_description, service_offering, assignment_group)), '\\s+', ' ', 'g') || ' ' AS txt FROM t),
c0 AS (SELECT x.number, x.txt, rules.category, rules.kw, rules.w FROM x JOIN rules ON contains(x.txt, rules.kw)),
m AS (SELECT number, category, sum(w) AS score FROM c0
      WHERE regexp_matches(txt, '[^\\p{{L}}\\p{{Nd}}]' || regexp_escape(kw) || '[^\\p{{L}}\\p{{Nd}}]')
      GROUP BY 1, 2),
b AS (SELECT number, category, score, sum(score) OVER (PARTITION BY number) AS total,
             row_number() OVER (PARTITION BY number ORDER BY score DESC, category COLLATE "C") AS r FROM m)
SELECT t.number, b.category, coalesce(b.score / b.total, 0.0)::DOUBLE AS confidence, 'Keyword' AS classification_method
FROM t LEFT JOIN b ON b.number = t.number AND b.r = 1
"""
