"""ML models: probability of default, points scorecard, reject inference and segmentation."""
