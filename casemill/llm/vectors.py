"""Integer quantisation of embeddings, for exact and reproducible scores and distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform


def quantize_embeddings(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id``, ``label`` and a quantised ``vector`` for each valid ``embedding``.

    Each component ``x`` becomes ``floor(scale * x)``. Rows are dropped if the embedding is null or
    contains a null, infinite or NaN component. Other columns are ignored.
    """
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings_df.where(is_valid).select(
        "vec_id", "label", vector.alias("vector")
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to ``width`` or the maximum length. Nulls become zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
