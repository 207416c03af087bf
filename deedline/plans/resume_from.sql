-- Roll rows after the first 4,500 in (roll_file, line_no) order, with their positions.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY roll_file, line_no) AS position, roll_file, line_no, parcel_id
    FROM roll_rows
) WHERE position > 4500
