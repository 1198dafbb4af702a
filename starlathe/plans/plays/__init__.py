"""A music service's star schema: the ``songplays`` fact table with ``users``, ``songs``, ``artists`` and ``time``.

Four load strategies build it from the same event log and song catalogue. They differ by design to suit different needs:

=========  ============================  =========  =================  ======================
Load       Song join keys                No match   Multiple matches   Dimensions
=========  ============================  =========  =================  ======================
upsert     title, artist, duration       kept       first match        one row per id
staged     title, artist                 dropped    one row per match  distinct rows
lake       title, artist                 dropped    one row per match  one row per record
refresh    title, artist, whole seconds  kept       one row per match  distinct rows
=========  ============================  =========  =================  ======================

Start with ``upsert``: it is the only strategy that guarantees unique dimension keys and counts each play exactly once.
"""
