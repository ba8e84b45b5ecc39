SELECT * FROM fundamentals_cache WHERE ebitda > 0 AND NOT isnan(ebitda)
