"""Score a batch of customers against a block of products."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def recommend_unpurchased(
    customers: pa.RecordBatch, products: pa.RecordBatch, limit: int
) -> pa.RecordBatch:
    """Return ``customer_id``, ``product`` and ``score`` for up to ``limit`` top products per customer, excluding ``bought``."""
    scores = _to_factor_matrix(customers) @ _to_factor_matrix(products).T
    purchased_cols = pc.index_in(customers["bought"].flatten(), products["product"])
    purchased_rows = pc.list_parent_indices(customers["bought"]).filter(
        purchased_cols.is_valid()
    )
    scores[purchased_rows.to_numpy(), purchased_cols.drop_null().to_numpy()] = -np.inf

    top_k = min(limit, len(products))
    product_idx = np.argpartition(scores, -top_k, axis=1)[:, -top_k:].ravel()
    customer_idx = np.repeat(np.arange(len(customers)), top_k)
    columns = [
        customers["customer_id"].take(customer_idx),
        products["product"].take(product_idx),
        scores[customer_idx, product_idx],
    ]
    return pa.record_batch(columns, ["customer_id", "product", "score"]).filter(
        np.isfinite(columns[2])
    )


def _to_factor_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["factors"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
