"""Format conversations for training, with loss masks and round-trip validation.

To prevent delimiter injection, each conversation is rendered, parsed and compared with its source.
Turns that fail to round-trip because they contain template delimiters are escaped until they pass.
All other text is left unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.chat_template import ChatTemplate, Turn, unescape
from skytally.llm.tasks import Batches, iter_tuples
from skytally.operators.joins import null_safe_join
from skytally.sources.scratch import materialize

DEFAULT_TEMPLATE = ChatTemplate()

_ROWS_PER_BATCH = 128
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escaped_turns": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "escaped_turns": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per conversation.

    ``loss_spans`` holds the code point ranges of text from ``trained_roles``, excluding delimiters.
    Conversations longer than ``max_turns`` are split across tasks into multiple rows with ``whole``
    set to false. Concatenate these in ``section``, ``piece`` order to reassemble them.

    Null text and roles are treated as empty strings, and rows with a null ``conv_id`` form one
    conversation. Rows are sorted by turn (nulls last), role and text; duplicates are kept as
    separate turns. Other columns are ignored, and empty input produces empty output.
    """
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_counts = normalized_turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(F.col("count") > max_turns).select("conv_id")
    )

    def render_partition(batches: Batches) -> Iterator[tuple]:
        for section_key, section_rows in groupby(
            iter_tuples(batches), itemgetter(0, 1)
        ):
            section_turns = (Turn(role, text) for _, _, role, text in section_rows)
            for chunk_index in count():
                if not (chunk := list(islice(section_turns, max_turns))):
                    break
                text, parsed, n_escaped = template.render(chunk)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role in trained_roles
                ]
                yield *section_key, chunk_index, text, spans, n_escaped

    def format_subset(join_type: str, section: Column, is_whole: bool) -> DataFrame:
        return (
            null_safe_join(normalized_turns, long_conv_ids, ["conv_id"], join_type)
            .withColumn("section", section.cast("long"))
            .repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "section", "role", "text")
            .mapInArrow(
                lambda b: _to_record_batches(render_partition(b), _FORMATTED_SCHEMA),
                from_arrow_schema(_FORMATTED_SCHEMA),
            )
            .withColumn("whole", F.lit(is_whole))
        )

    return format_subset("left_anti", F.lit(0), True).unionByName(
        format_subset("left_semi", F.floor(F.col("turn") / max_turns), False)
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute checksums of :func:`format_conversations` output for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is sequential, so the
    chunks of a long conversation are streamed through a single task, one at a time.
    """

    def digest_conversation(conv_id: int | None, chunks: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = escaped_turns = 0
        for _, text, spans, n_escaped in chunks:
            for turn, _, _ in template.parse(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(text)
            escaped_turns += n_escaped
        digest_fields = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
        return conv_id, n_turns, *digest_fields, formatted_chars, escaped_turns

    def digest_partition(batches: Batches) -> Batches:
        conversations = groupby(iter_tuples(batches), itemgetter(0))
        return _to_record_batches(
            (digest_conversation(*conv) for conv in conversations), _DIGEST_SCHEMA
        )

    def compute_digests(df: DataFrame) -> DataFrame:
        input_df = df.select("conv_id", "text", "loss_spans", "escaped_turns")
        return input_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))

    chunked_df = (
        formatted_df.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "piece")
    )
    return compute_digests(formatted_df.where("whole")).unionByName(
        compute_digests(chunked_df)
    )


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(dict(zip(schema.names, zip(*batch_rows))), schema=schema)
