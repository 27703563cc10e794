"""Process a queue of mixed command types, with exactly the result of applying them sequentially in ``cmd_id`` order.

The queue is never iterated in order. Instead, ``apply`` splits the work into stages by dependency:

``calls``
    A record is always deleted by its first authorized unlink, so record lifetimes are known up front.
``histories``
    The calls on each offer and on each listing form a history. Offer and listing histories depend on each other: an
    acceptance uses the offer's current price and listing, while a sale or a deletion affects the listing's current
    offers. They are replayed alternately until they reach a fixed point. Effects only propagate forward in time, so
    the only fixed point is the correct history, and each iteration resolves at least the earliest inconsistency in
    every group of linked records.
``creations``
    Creates and copies read those histories but can't affect them, since no queued command can reference a new id.
``edits``
    Sales and deletions also cascade to records that no call references directly.

In ``apply``, commands that share a ``request_id`` succeed or fail independently. ``transactions`` first determines
which requests commit atomically, and applies only those.
"""
