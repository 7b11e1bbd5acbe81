"""The chat request that asks a language model to turn a question into SQL for the dashboard view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.grades import COMPLIANCE, EFFECTIVENESS, SCORES
from gradestar.plans.star import DASHBOARD_VIEW
from gradestar.questions.intake import read_requests, filter_valid_questions
from gradestar.sources.tables import Table

# The default model and its settings: nearly deterministic, with room for one query.
MODEL_NAME = "llama-3.3-70b-versatile"
TEMPERATURE = 0.1
MAX_TOKENS = 500

# The dialect of the database that the dashboard reads.
DIALECT = "PostgreSQL"

_COLUMN_DESCRIPTIONS = {
    "country_id": "the country's key",
    "country": "the country's name, always in lower-case",
    "continent": "the continent's name, null if it is unknown",
    "report_date": "the date of the assessment report",
    "metric_code": "the graded metric, such as R.1 or IO1",
    "type": f"either '{COMPLIANCE.type}' (technical compliance) or '{EFFECTIVENESS.type}' (effectiveness)",
    "score_numeric": f"the grade as a score from {min(SCORES)} to {max(SCORES)}, where higher is better",
}


def system_message(view: Table = DASHBOARD_VIEW, dialect: str = DIALECT) -> str:
    """Describe the view and the rules for an answer. The column list follows the view's schema."""
    columns = [
        f"- {name} {data_type}"
        + (f": {_COLUMN_DESCRIPTIONS[name]}" if name in _COLUMN_DESCRIPTIONS else "")
        for name, data_type in view.columns.items()
    ]
    return "\n".join(
        [
            f"Translate the user's question into one query in the {dialect} dialect.",
            f"The only relation is the view {view.name}, with one row per grade and these columns:",
            *columns,
            "Reply with SQL only: no explanation, no Markdown and no comments.",
            "If the question is unclear, reply with a general SELECT on the view.",
        ]
    )


def build_chat_prompts(
    questions: DataFrame, model_name: str = MODEL_NAME, context: str | None = None
) -> DataFrame:
    """One chat request per valid question, as columns and as the JSON ``payload`` to post."""
    prompts = questions.select(
        "request_id",
        F.lit(model_name).alias("model"),
        F.lit(context or system_message()).alias("system_message"),
        F.col("question").alias("user_message"),
        F.lit(TEMPERATURE).alias("temperature"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
    )
    messages = F.array(
        *(
            F.struct(
                F.lit(role).alias("role"), F.col(f"{role}_message").alias("content")
            )
            for role in ("system", "user")
        )
    )
    payload = F.struct("model", messages.alias("messages"), "temperature", "max_tokens")
    return prompts.withColumn("payload", F.to_json(payload))


def build_prompts(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MODEL_NAME,
    dialect: str = DIALECT,
) -> DataFrame:
    """The chat request for each valid question, with the view's schema and the answer rules as context."""
    return build_chat_prompts(
        filter_valid_questions(read_requests(spark, data_dir)),
        model_name,
        system_message(dialect=dialect),
    )
