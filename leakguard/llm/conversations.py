"""Chat transcripts: logged snapshots collapsed to whole conversations, then rendered with a template.

Chat logs often store a conversation again after every turn. A rolling hash of
the turns so far names every prefix; a conversation whose full hash is a prefix
of a longer one is a snapshot of it and goes, by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Turns of conversations that are not a prefix of a longer one.

    ``turns`` has ``conversation``, ``turn`` (order), ``role`` and ``text``.
    Returns ``conversation``, ``place`` (from 1), ``role``, ``text`` and
    ``copies``, the number of conversations with the same turns; of these the
    smallest id stays. A null role or text counts as empty, a null turn comes
    first, turns with the same number are put in order of role and text, and
    rows repeated in full count once. Rows with a null conversation are left
    out; other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation),
        F.col(turn).alias("number"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.filter(F.col(conversation).isNotNull()).distinct()
    order = Window.partitionBy(conversation).orderBy("number", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("last", F.lead("place").over(order).isNull())
    # The place is hashed with each turn, so the combined hash depends on the order of the turns.
    so_far = Window.partitionBy(conversation).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = {f"h{i}": F.bit_xor(F.xxhash64(F.lit(i), "place", "role", "text")).over(so_far) for i in (1, 2)}
    names = ["place", *hashes]
    prefixes = rows.select(conversation, "last", "place", *[h.alias(n) for n, h in hashes.items()])
    whole = prefixes.filter("last").groupBy(*names).agg(F.min(conversation).alias(conversation), F.count("*").alias("copies"))
    longer = prefixes.filter("not last").select(*names).distinct()
    kept = whole.join(longer, names, "left_anti").select(conversation, "copies")
    return rows.join(kept, conversation).select(conversation, "place", "role", "text", "copies")


def render_conversations(turns: DataFrame, conversation: str = "conv_id", template: str = "<|im_start|>%s\n%s<|im_end|>\n") -> DataFrame:
    """One training text per conversation of ``turns`` (``place``, ``role``, ``text``, ``copies``).

    ``template`` takes the role and the text of a turn. Returns
    ``conversation``, ``n_turns``, ``copies`` and ``rendered``.
    """
    said = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    whole = turns.groupBy(conversation).agg(said.alias("said"), F.first("copies").alias("copies"))
    text = F.array_join(F.transform("said", lambda t: F.format_string(template, t["role"], t["text"])), "")
    return whole.select(conversation, F.size("said").alias("n_turns"), "copies", text.alias("rendered"))
