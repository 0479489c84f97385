"""Nearest-neighbour search among rows with missing values.

Let S be the columns observed in both rows, out of p in total. The squared distance is ``p / |S|``
times the sum of the squared standardised differences over S, and is undefined if S is empty.
Neighbours are ranked by squared distance rounded to nine decimals, with ties broken by id.

``index`` defines the Spark jobs. ``layout`` and ``cells`` partition the donors, ``regions``
determines each query's search space, and ``blocks`` groups donors and queries into bounded blocks.
``tasks`` passes each block to ``kernel``, which ranks its donors using ``sieve``, ``boxes``,
``sketches`` and ``distances``. ``offers`` merges each query's results across blocks.
"""

__all__ = []
