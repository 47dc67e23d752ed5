"""Brute-force helpers for small inputs."""


def groups_of(ids, linked):
    """Smallest id reachable from every id, where ``linked(i, j)`` tells whether two positions are linked."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        least[find(i)] = min(x, least.get(find(i), x))
    return [least[find(i)] for i in range(len(ids))]
