"""Business reports that compare the scorecards: KPIs, activation, targets and economics."""
