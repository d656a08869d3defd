SELECT as_of, scope, gauge, band, dial FROM gauges
