SELECT interaction_id, post_id, user_id, kind, ts FROM ($reactions)
