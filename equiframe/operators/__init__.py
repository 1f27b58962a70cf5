"""DataFrame operators: staging, indicators, ranks, factors, scores, facts, news and checks."""
