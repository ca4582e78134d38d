SELECT * EXCLUDE (snapshot_id, vector_index) FROM ${decoded_vectors}
