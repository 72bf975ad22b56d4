"""Change-log operators.

A change log holds one row per captured change: ``seq`` (arrival order),
``op`` (``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete), the old
row image ``before`` and the new row image ``after``. The operators here are
generic over the image layout: they take the name of the key field inside the
images.

Scale notes. A message bus may deliver a change twice; such copies are
identical rows with the same ``seq``. Folding a log into current state does not
need to remove them first: the latest change per key is taken with ``max`` over
``struct(seq, ...)``, a partial (map-side) aggregate that gives the same row for
identical copies. Signed sums do need exactly one copy, so they deduplicate on
``seq`` first. No operator orders the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT_OPS = ("r", "c")
AFTER_OPS = ("r", "c", "u")
BEFORE_OPS = ("u", "d")
KNOWN_OPS = ("r", "c", "u", "d")


def change_key(key_field: str) -> Column:
    """The changed row's key: from the new image, else from the old one."""
    return F.coalesce(F.col("after")[key_field], F.col("before")[key_field])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One copy of each change. Copies are identical rows with the same ``seq``."""
    return changes.dropDuplicates(["seq"])


def latest_changes(changes: DataFrame, key_field: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The highest-``seq`` change of every key, as ``key`` and struct ``last``.

    ``last`` holds ``seq``, ``op``, ``after`` and any ``extra`` change columns.
    The aggregate is partial: each task keeps one change per key before the
    shuffle, so a key's history never travels whole.
    """
    last = F.struct(F.col("seq"), F.col("op"), *[F.col(c) for c in extra], F.col("after"))
    return changes.select(change_key(key_field).alias("key"), last.alias("last")).groupBy("key").agg(F.max("last").alias("last"))


def current_images(changes: DataFrame, key_field: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fold a change log into the table it describes.

    A key's current row is the new image of its highest-``seq`` change; a key
    whose last change is a delete (or carries no new image) has no row.
    Returns the latest-change frame restricted to live keys (``key``,
    ``last``); use :func:`current_state` for the plain table.
    """
    latest = latest_changes(changes, key_field, extra)
    return latest.where((F.col("last.op") != F.lit("d")) & F.col("last.after").isNotNull())


def current_state(changes: DataFrame, key_field: str) -> DataFrame:
    """The current table: one row per live key with the image's fields as columns."""
    return current_images(changes, key_field).select("last.after.*")


def signed_images(changes: DataFrame) -> DataFrame:
    """Signed row images of each distinct change.

    The new image of ``r``, ``c`` and ``u`` changes is an addition (``sign``
    +1); the old image of ``u`` and ``d`` changes is a retraction (``sign`` -1).
    Images the op does not use are ignored. Columns: ``seq``, ``op``, ``sign``,
    ``image`` (struct), plus ``ts_ms``.
    """
    entries = F.array(
        F.when(F.col("op").isin(*AFTER_OPS) & F.col("after").isNotNull(), F.struct(F.lit(1).alias("sign"), F.col("after").alias("image"))),
        F.when(F.col("op").isin(*BEFORE_OPS) & F.col("before").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image"))),
    )
    return (
        distinct_changes(changes)
        .select("seq", "op", "ts_ms", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .select("seq", "op", "ts_ms", F.col("e.sign").alias("sign"), F.col("e.image").alias("image"))
    )


def unwrap_changes(changes: DataFrame) -> DataFrame:
    """Signed rows with the image's fields flattened next to ``seq``, ``op`` and ``sign``."""
    return signed_images(changes).select("seq", "op", "sign", "image.*")


def filter_changes(changes: DataFrame, key_field: str, predicate) -> DataFrame:
    """Turn a filter over a change stream into keyed upserts and deletes.

    ``predicate(image_column)`` must return false (not NULL) for an absent
    image. A change whose new image matches is an ``upsert``; otherwise one
    whose old image matched is a ``delete``; other changes leave the filtered
    table as it was and give no row. Applying the actions in ``seq`` order to
    an empty table yields the filtered current table.
    """
    after_ok = predicate(F.col("after"))
    before_ok = predicate(F.col("before"))
    action = F.when(after_ok, F.lit("upsert")).when(before_ok, F.lit("delete"))
    return (
        distinct_changes(changes)
        .select("seq", change_key(key_field).alias(key_field), action.alias("action"))
        .where(F.col("action").isNotNull())
    )


def update_changes(current: DataFrame, key_field: str, set_fields: dict[str, Column]) -> DataFrame:
    """Update envelopes that set fields on every row of ``current``.

    ``current`` holds the rows to change in a struct column ``image``. The
    result has ``op`` 'u', ``before`` the row as it is and ``after`` the row
    with ``set_fields`` replaced; every other field is unchanged. Folding these
    changes after the log gives the updated table.
    """
    after = F.col("image")
    for name, value in set_fields.items():
        after = after.withField(name, value)
    return current.select(
        F.col("image")[key_field].alias(key_field),
        F.lit("u").alias("op"),
        F.col("image").alias("before"),
        after.alias("after"),
    )


def snapshot_changes(snapshot: DataFrame, image_columns: list[str], below_seq: int) -> DataFrame:
    """Wrap a table export as ``r`` envelopes ordered before ``below_seq``.

    Each exported row becomes ``op`` 'r' with ``before`` NULL and ``after`` the
    row. Its ``seq`` is distinct and lower than ``below_seq``; the values come
    from ``monotonically_increasing_id`` so no task orders the whole export.
    """
    after = F.struct(*[F.col(c) for c in image_columns])
    return snapshot.select(
        (F.lit(below_seq) - F.lit(1) - F.monotonically_increasing_id()).alias("seq"),
        F.lit("r").alias("op"),
        F.lit(None).cast(after_type(snapshot, image_columns)).alias("before"),
        after.alias("after"),
    )


def after_type(df: DataFrame, columns: list[str]) -> str:
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in df.schema.fields if f.name in columns)
    return f"struct<{fields}>"


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame, image_columns: list[str]) -> DataFrame:
    """One change stream: the export as snapshot rows, then every distinct change.

    The export's rows get ``seq`` values below the lowest change ``seq`` (one
    scalar aggregate), so folding the result by ``seq`` gives the current table.
    """
    low = changes.agg(F.min("seq")).first()[0]
    below = min(low, 0) if low is not None else 0
    snap = snapshot_changes(snapshot, image_columns, below)
    return snap.unionByName(distinct_changes(changes).select("seq", "op", "before", "after"))


def validate_changes(changes: DataFrame, key_field: str, time_field: str | None) -> DataFrame:
    """Check each distinct change against the envelope rules.

    Adds ``reason``: ``bad_op`` (op not r, c, u, d), ``bad_images`` (images do
    not fit the op: r and c carry only the new image, d only the old one, u
    both), ``null_id`` (an image lacks its key), ``id_mismatch`` (an update's
    two images name different keys), ``time_changed`` (an update moved
    ``time_field``), or NULL for a clean change. The first rule broken wins.
    """
    op = F.col("op")
    has_b, has_a = F.col("before").isNotNull(), F.col("after").isNotNull()
    fits = (
        F.when(op.isin(*INSERT_OPS), has_a & ~has_b)
        .when(op == "d", has_b & ~has_a)
        .otherwise(has_a & has_b)
    )
    null_id = (has_a & F.col("after")[key_field].isNull()) | (has_b & F.col("before")[key_field].isNull())
    is_u = op == "u"
    mismatch = is_u & (F.col("after")[key_field] != F.col("before")[key_field])
    reason = (
        F.when(~F.coalesce(op.isin(*KNOWN_OPS), F.lit(False)), F.lit("bad_op"))
        .when(~fits, F.lit("bad_images"))
        .when(null_id, F.lit("null_id"))
        .when(mismatch, F.lit("id_mismatch"))
    )
    if time_field:
        moved = is_u & ~F.col("after")[time_field].eqNullSafe(F.col("before")[time_field])
        reason = reason.when(moved, F.lit("time_changed"))
    return distinct_changes(changes).withColumn("reason", reason)
