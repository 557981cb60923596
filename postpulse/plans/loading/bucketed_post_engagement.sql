$post_engagement
