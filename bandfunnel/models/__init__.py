"""Models trained on KPIs and historical responses: segmentation, lookalikes, propensity, uplift and offers."""
