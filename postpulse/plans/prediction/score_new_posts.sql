SELECT * EXCLUDE (created_at) FROM ($scored_new_posts)
