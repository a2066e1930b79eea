"""Compaction planning that limits both read and write amplification as a table grows.

Each part has a weight, initially its size. When there are too many parts, the lowest-weight part is
compacted with all newer ones, and its weight is subtracted from each older one. A large part is
therefore rewritten only once the compactions that skipped it have cost as much as rewriting it.
Only the newest parts are compacted, which preserves their order. This is Greedy-Dual from Mathieu,
Rajaraman, Young and Yousefi, "Competitive Data-Structure Dynamization" (SODA 2021).
"""

from postloom.storage import Location

# Parts below this size have zero weight, since job startup costs more than rewriting them.
BYTES_PER_WEIGHT = 1 << 20

# Maps each part's path, relative to the output folder, to its weight. Ordered oldest first.
PartWeights = dict[str, int]


def get_part_weight(part: Location) -> int:
    return part.size() // BYTES_PER_WEIGHT


def plan_compaction(parts: PartWeights, most: int) -> tuple[PartWeights, list[str]]:
    """Return the parts to retain and the newest paths to compact, leaving at most `most` parts."""
    if len(parts) <= most:
        return parts, []
    paths = list(parts)
    min_weight_path = min(paths[:most], key=parts.get)
    start = paths.index(min_weight_path)
    return {
        path: parts[path] - parts[min_weight_path] for path in paths[:start]
    }, paths[start:]
