"""Product reviews: columnar conversion, rating reports and families of similar products."""
