"""Merge an ordered command feed into the registry.

Each command sees the effects of earlier commands on the same asset, so last-write-wins would be
incorrect: claim, approve, claim differs from claim, claim, approve. The merge has three steps.

1. `replay` partitions commands by asset, together with the few stored rows that they can depend on.
   `segments` splits a hot asset's commands across multiple tasks.
2. `rules` evaluates each command in order. It is the only step that runs in Python, and yields the
   *effects*: each command with its outcome and the status changes that it caused. An expire-only
   feed needs no ordered replay, so `expires` computes its effects with joins.
3. `effects` and `reports` build the new tables from the effects, using aggregations and joins.
"""
