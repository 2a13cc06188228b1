"""Statistical models of pet activity, fitted with Spark over the whole fleet."""
