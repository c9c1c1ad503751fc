"""DataFrame -> DataFrame steps of the order, receipt and quote analyses."""
