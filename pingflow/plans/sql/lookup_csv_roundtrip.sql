SELECT cvegeo, cluster FROM zone_clusters
