"""Count support for extensions of a sequential pattern within one batch of customers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PurchaseHistories:
    """Index of customer purchase histories, each a list of ``product`` (a zero-based index) and ``day`` structs."""

    def __init__(self, histories: pa.ListArray, num_products: int) -> None:
        customer = pc.list_parent_indices(histories).to_numpy()
        product, day = (
            histories.flatten().field(name).to_numpy() for name in ("product", "day")
        )
        day = day - day.min() + 1

        self._span = int(day.max()) + 1
        self._purchases = np.sort(
            (product * len(histories) + customer) * self._span + day
        )
        self._last_day = np.zeros((len(histories), num_products), np.int32)
        np.maximum.at(self._last_day, (customer, product), day)

    def continuations(
        self, prefix: Sequence[int], candidates: Sequence[int]
    ) -> np.ndarray:
        """Count the customers who bought each candidate on any day after their earliest match of ``prefix``."""
        num_customers = len(self._last_day)
        customers = np.arange(num_customers)
        match_day = np.zeros(num_customers, np.int32)
        for product in prefix:
            has_later_purchase = self._last_day[customers, product] > match_day
            customers = customers[has_later_purchase]
            match_day = match_day[has_later_purchase]
            base_key = (product * num_customers + customers) * self._span
            next_purchase_idx = np.searchsorted(
                self._purchases, base_key + match_day, side="right"
            )
            match_day = (self._purchases[next_purchase_idx] - base_key).astype(np.int32)
        return (self._last_day[customers][:, candidates] > match_day[:, None]).sum(
            axis=0, dtype=np.int32
        )
