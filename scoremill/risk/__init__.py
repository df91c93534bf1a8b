"""Credit-risk analysis of the two scorecards.

There are only 551 valid scores, so these reports first count applications per group and score.
Ranking, cumulative sums and resampling then run on these histograms, whose size is independent of
the input row count.
"""
