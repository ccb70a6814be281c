"""Market regime and price direction models. Data stays on the executors; only parameters return to the driver."""
