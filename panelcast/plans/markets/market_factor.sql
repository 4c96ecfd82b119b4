-- An expression: the share of a sale in `atc3` that `market` is credited with.
coalesce(
    MAP {'HTN C07': 0.75, 'IHD C07': 0.25, 'HTN C08': 0.9, 'IHD C08': 0.1}
        [market || ' ' || left(atc3, 3)],
    1)::DOUBLE
