"""SQL equivalent of ``learning.fit_scaler``, the only job there with a closed form in SQL."""

from riskdesk.functions.features import FEATURES
from riskdesk.plans.shared_sql import with_shared_ctes

FEATURE_MOMENTS = with_shared_ctes(
    " UNION ALL ".join(
        f"""
        SELECT {number} AS feature_no, '{name}' AS feature, count(*) AS records,
               avg({name}) AS mean,
               if(count(DISTINCT {name}) = 1, 1, stddev_pop({name})) AS scale
        FROM prepared WHERE scorable""" for number, name in enumerate(FEATURES, start=1)
    )
)
