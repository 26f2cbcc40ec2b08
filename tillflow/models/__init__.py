"""Statistical estimates and models. All are deterministic and fitted from Spark aggregates."""
