-- records: newest_loaded_records
-- uses: build_mart
SELECT * FROM build_mart
