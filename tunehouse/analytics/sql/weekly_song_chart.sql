-- uses: all_plays
WITH ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INT AS chart_rank
    FROM all_plays
    GROUP BY week_start, song_id
)
SELECT this.week_start, this.chart_rank, this.song_id, this.plays, previous.chart_rank AS previous_rank,
       (row_number() OVER (PARTITION BY this.song_id ORDER BY this.week_start))::INT AS weeks_on_chart
FROM ranked this
LEFT JOIN ranked previous ON previous.song_id = this.song_id AND previous.week_start = this.week_start - 7
WHERE this.chart_rank <= 40
