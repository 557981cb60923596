SELECT * FROM ($scored_new_posts)
