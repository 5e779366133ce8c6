"""Aids for the curator against plain Python over the same rows."""

import os
from collections import Counter

import numpy as np
import pytest

from plankset.operators import grouping
from plankset.plans import extraction, regroup


def merged(own, parents, least):
    """Each used taxon's class, by passing small pools up from the deepest taxa."""
    def chain(taxon):
        seen = [taxon]
        while (up := parents[seen[-1]]) in parents:
            if up in seen:
                return [taxon]
            seen.append(up)
        return seen

    chains = {t: chain(t) for t in parents}
    pools, holder = {t: [t] if t in own else [] for t in parents}, {}
    for taxon in sorted(parents, key=lambda t: -len(chains[t])):
        total = sum(own[t] for t in pools[taxon])
        if total < least and len(chains[taxon]) > 1:
            pools[parents[taxon]] += pools[taxon]
        else:
            holder.update(dict.fromkeys(pools[taxon], taxon))
    return holder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draft_grouping_of_the_archive(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    parents = {r.taxon_id: r.parent_id for r in spark.read.parquet(f"{root}/taxa.parquet").collect()}
    own = Counter(r.taxon_id for r in extraction.validated_objects(spark, root).collect() if r.taxon_id in parents)
    rows = regroup.draft_grouping(spark, root).collect()
    holder = merged(own, parents, 100)
    sizes = Counter()
    for taxon, group in holder.items():
        sizes[group] += own[taxon]
    assert sorted((r.id, r.n0, r.group_id, r.n1) for r in rows) == sorted((t, own[t], g, sizes[g]) for t, g in holder.items())


def test_draft_grouping_with_circles_and_lost_parents(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 2, 5: 99, 6: 5, 7: 8, 8: 7, 9: 8, 10: 10, 11: 3}
    own = {2: 1, 3: 4, 4: 12, 6: 2, 7: 1, 8: 20, 9: 3, 10: 1, 11: 5}
    taxa = spark.createDataFrame([(t, p, f"taxon {t}") for t, p in parents.items()], "taxon_id long, parent_id long, display_name string")
    counts = spark.createDataFrame(list(own.items()), "taxon_id long, n0 long").join(grouping.ancestor_paths(taxa), "taxon_id")
    got = {r.id: (r.group_id, r.level1) for r in grouping.draft_classes(counts, taxa, 4, least=10).collect()}
    assert got == {t: (g, f"taxon {g}") for t, g in merged(own, parents, 10).items()}
