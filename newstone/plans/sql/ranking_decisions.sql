SELECT as_of, scope, direction, reason IS NOT NULL AS skipped, reason FROM rankings
