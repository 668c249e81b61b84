import math


def norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def same_rows(a, b, places=6):
    ka = sorted((tuple(norm(x, places) for x in r) for r in a), key=repr)
    kb = sorted((tuple(norm(x, places) for x in r) for r in b), key=repr)
    return ka == kb
