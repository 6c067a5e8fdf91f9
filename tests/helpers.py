import datetime
import math


def norm(v):
    """Comparable form of a value: floats to 6 places, NaN as None, UTC-naive times."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
