"""DataFrame operators on changelogs and tables, for any key and value type.

A **changelog** has one row per change:

``key``
    The key of the changed record. Never null.
``value``
    The new value. Null is a *tombstone* and deletes the key.
``seq``, ``sub``
    The change's *position*: the sequence number of the source record, then the change's index
    within that record. Positions are unique within a key and fully determine the order.
``ts``
    The producer timestamp. It is passed through and never used for ordering.

A **table** has the same columns and one row per live key.

Operators that process a key's history take ``slices``, which lets them spread a hot key over
many tasks; see :mod:`rollcall.operators.slices`.
"""
